"""URL rules, vector search and chat parsing on small made-up inputs."""

import random

from pyspark.sql import functions as F

from tradepost.llm import chat, url_filter, vector_search


def test_longest_site_rule_then_patterns(spark):
    rules = (url_filter.site_rules(spark, [("com/", "allow"), ("example.com/en/", "block"),
                                           ("www.example.com/en/", "allow"), ("org", "block")])
             .unionByName(url_filter.pattern_rules(spark, [("bets", r"^([^/]*\.)?free-bets\.", ["bets"], "block")])))
    want = {
        "http://a.example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://free-bets.net/": ("free-bets.net", "/", None, "block"),
        "http://free-bets.com/": ("free-bets.com", "/", "com/", "allow"),
        "http://x.org#y": ("x.org", "", "org", "block"),
        "http://x.organic/": ("x.organic", "/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash", 1) for u in [*want, "http://x.org#y"]], "url string, rule string, best int")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(want) + 1
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == want
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_rules_without_ascii_words_apply(spark):
    rules = (url_filter.site_rules(spark, [("пример.рф/", "block"), ("com/", "allow")])
             .unionByName(url_filter.pattern_rules(spark, [("long", r"^.{40}", [], "block"),
                                                           ("casino", "казино", ["казино"], "block")])))
    want = {"http://www.пример.рф/": ("пример.рф/", "block"), "http://казино.рф/": (None, "block"),
            f"http://a.net/{'x' * 40}": (None, "block"), f"http://a.com/{'x' * 40}": ("com/", "allow"),
            "http://a.net/": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(u,) for u in want], "url string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert len(rows) == len(want) and {r.url: (r.rule, r.verdict) for r in rows} == want


def test_top_products_match_a_full_search(spark):
    rng = random.Random(1)
    vectors = {k: [rng.randint(-900, 900) for _ in range(40)] for k in range(300)}
    vectors[7], vectors[8], vectors[9] = vectors[6], vectors[6], [0] * 40
    rows = [*vectors.items(), (50, vectors[50]), (301, None), (None, [1]), (302, [None] * 40), (303, [5, 5])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = vector_search.top_products(df, F.col("vec_id") % 50 == 0, 10).collect()
    usable = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    want = []
    for k, (i, query) in enumerate(usable):
        if i % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), j) for n, (j, v) in enumerate(usable) if n != k)
            want += [(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, found)) == sorted(want)
    assert vector_search.top_products(df.limit(0), F.lit(True)).count() == 0


def test_products_beyond_doubles_are_exact(spark):
    df = spark.createDataFrame([(0, [2 ** 40, 1]), (1, [2 ** 20, 1]), (2, [2 ** 20, 2])], "vec_id long, vector array<long>")
    found = vector_search.top_products(df, F.col("vec_id") == 0, 1).collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 2 ** 60 + 2)]


def test_components_with_nulls_are_left_out(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([None],), (None,), ([float("inf")],)]
    df = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in df.select(vector_search.quantized(F.col("v"))).collect()] == [[512, -1], None, None, None, None]


def test_roles_without_markers_are_recovered(spark):
    # The chats are made up.  Every turn has two lines, and a third of the chats
    # lack the marker of their third turn.
    styles = [("User: ", "Assistant: "), ("### Human: ", "### Response: "), ("Q: ", "A: ")]
    labelled = [[("user" if t % 2 == 0 else "assistant",
                  f"{'' if t == 2 and k % 9 < 3 else styles[k % 3][t % 2]}words about topic {t}\nand a second line")
                 for t in range(6)] for k in range(60)]
    df = spark.createDataFrame([(turns,) for turns in labelled], "turns array<struct<role:string,text:string>>")
    model = chat.train(df)
    text = "User: how is it?\nsay\nAssistant: fine\nthanks\nand now\nwhat next\nA: go\non"
    chats = spark.createDataFrame([(1, text), (2, None), (3, " \n")], "id int, text string")
    rows = chats.withColumn("turns", chat.parse_turns(F.col("text"), model, chats)).withColumn(
        "flat", chat.render(F.col("turns"))).orderBy("id").collect()
    assert [(t.role, t.text) for t in rows[0].turns] == [
        ("user", "how is it?\nsay"), ("assistant", "fine\nthanks"), ("user", "and now\nwhat next"),
        ("assistant", "go\non")]
    assert rows[0].flat.startswith("<|user|>\nhow is it?\nsay\n<|end|>\n<|assistant|>\nfine")
    assert [len(r.turns) for r in rows[1:]] == [0, 0]
