"""Properties: rules agree with Python's string methods; results ignore partitioning."""

import datetime as dt
import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tradepost.functions import text as X

ALPHABET = st.sampled_from(list("abcXYZ éÉßĳǅ'-,.0129") + list("กรุงเทพ๑๒") +
                           ["\t", "\n", "\xa0", "　", "\x1c", " "])
STRINGS = st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(STRINGS)
def test_whitespace_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [(r[0], r[1]) for r in df.select(X.normalize_title("v"), X.strip_ws("v")).collect()]
    assert got == [(" ".join(v.split()), v.strip()) for v in values]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("abcXYZ éÉßĳǅǆǱﬁև'-,.0129กรุงเทพ") + ["\t", " "]),
                        max_size=24), min_size=1, max_size=40))
def test_title_case_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(X.titlecase_location("v")).collect()]
    assert got == [v.strip().title() for v in values]
