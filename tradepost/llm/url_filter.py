"""URL rules, found through the rarest word that each of them needs.

A rule is a regular expression over host and path together with the literal
words it cannot match without.  The rule is filed under the one of them that
the fewest URLs hold.  A URL's own words fetch the rules filed under them, and
only those rules run their expression.  Rules without such a word run on every
different host and path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.llm.frames import free_name

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = "rule string, pattern string, words array<string>, verdict string, site boolean"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.translate(text, UPPER, LOWER), "[^a-z0-9]+"), lambda w: w != ""))


def site_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules like ``example.com/en/`` with their verdicts.

    Such a rule fits the host, all its subdomains and every path that begins
    like its own.
    """
    rows = spark.createDataFrame(rules, "rule string, verdict string")
    host = F.substring_index("rule", "/", 1)
    path = F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)")
    # The last word of the path may be the beginning of a longer one.
    sure = F.concat(host, F.lit("/"), F.regexp_replace(path, "[A-Za-z0-9]+$", ""))
    return rows.select("rule", F.concat(F.lit(r"^([^/]*\.)?\Q"), host, F.lit(r"\E(?![^/])\Q"), path, F.lit(r"\E"))
                       .alias("pattern"), _words(sure).alias("words"), "verdict", F.lit(True).alias("site"))


def pattern_rules(spark: SparkSession, rules: list[tuple[str, str, list[str], str]]) -> DataFrame:
    """Rules of name, regular expression, needed words and verdict.

    The words are whole runs of letters and digits, in lower case, without
    which the expression cannot match.  Words with other than ASCII letters and
    digits are ignored; a rule without any other is tried on every URL.
    """
    return spark.createDataFrame([(*rule, False) for rule in rules], RULES)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``.

    The longest fitting site rule decides and is named in ``rule``.  Without
    one, ``rule`` is null and the longest fitting pattern rule decides, then
    ``default``.  Ties go to the rule first in order.  A null url, or one
    without ``://``, has an empty host and path and gets the default.  Columns
    of these names in ``pages`` are replaced; other columns stay.

    Every different host and path is judged once.  Rules are joined on words,
    so the planner sends a short list to all tasks and shuffles a long one.
    Rules without a usable word go to all tasks.
    """
    added = ["host", "path", "rule", "verdict"]
    pages = (pages.drop(*added).withColumn("host", url_host(F.col("url")))
             .withColumn("path", url_path(F.col("url"))))
    places = pages.select("host", "path").distinct()
    tokens = places.select("host", "path", F.explode(_words(F.concat("host", "path"))).alias("word"))
    rules = rules.withColumn("words", F.expr("filter(words, w -> w rlike '^[a-z0-9]+$')"))
    wanted = rules.select("rule", "pattern", "verdict", "site", F.explode("words").alias("word"))
    counts = (tokens.join(wanted.select("word").distinct(), "word", "left_semi")
              .groupBy("word").agg(F.count("*").alias("n")))
    index = (wanted.join(counts, "word").groupBy("rule", "pattern", "verdict", "site")
             .agg(F.min(F.struct("n", "word"))["word"].alias("word")))
    fits = F.expr("concat(host, path) rlike pattern")
    fitting = tokens.join(index, "word").where(fits).drop("word")
    wordless = rules.where("words is null or size(words) = 0").drop("words")
    if not wordless.isEmpty():
        named = places.where("host != '' or path != ''")
        fitting = fitting.unionByName(named.join(F.broadcast(wordless), fits))
    name = free_name(pages, "best")
    best = fitting.groupBy("host", "path").agg(
        F.min(F.struct((~F.col("site")).alias("last"), (-F.length("rule")).alias("size"), "rule", "verdict"))
        .alias(name))
    return (pages.join(best, ["host", "path"], "left")
            .withColumn("rule", F.when(~F.col(name)["last"], F.col(name)["rule"]))
            .withColumn("verdict", F.coalesce(F.col(name)["verdict"], F.lit(default)))
            .select(*[c for c in pages.columns if c not in added], *added))
