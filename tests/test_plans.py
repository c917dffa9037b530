"""Plan checks: rules stay on the JVM and no window runs over all rows at once."""

import os
import re

import pytest
from tradepost.jobs import  extraction

PAGE_JOBS = {"listing_links", "canonical_url", "card_title_image", "card_price_text", "card_location",
             "listing_records", "detail_condition", "detail_description", "enrich_with_details",
             "detailed_listing_records"}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def bracket_groups(text: str) -> list[str]:
    """Top-level ``[...]`` groups of one plan line."""
    groups, depth, start = [], 0, None
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i + 1])
    return groups


def unpartitioned_windows(plan: str) -> list[str]:
    """Window operators without partition columns (they run in a single task)."""
    found = []
    for line in plan.splitlines():
        m = re.search(r"\bWindow (\[.*)$", line)
        if m:
            # Printed as [functions], [partition keys], [ordering]; either of the
            # last two lists is left out when it is empty.
            groups = bracket_groups(m.group(1))
            keys = [g for g in groups[1:] if " ASC" not in g and " DESC" not in g]
            if not keys or keys[0] == "[]":
                found.append(line.strip()[:120])
    return found


@pytest.mark.parametrize("job", [extraction.card_price_text, extraction.card_location], ids=lambda f: f.__name__)
def test_card_rules_need_no_shuffle(spark, root, job):
    assert "Exchange" not in plan_text(job(spark, os.path.join(root, "sf0.001")))


def test_newest_pages_are_chosen_without_their_text(spark, root):
    plan = plan_text(extraction.enrich_with_details(spark, os.path.join(root, "sf0.001")))
    aggregates = [line for line in plan.splitlines() if "Aggregate(" in line]
    assert aggregates and not any("html" in line for line in aggregates)


def test_window_check_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    global_window = spark.range(5).withColumn("r", F.row_number().over(Window.orderBy("id")))
    keyed_window = spark.range(5).withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert unpartitioned_windows(plan_text(global_window))
    assert not unpartitioned_windows(plan_text(keyed_window))
