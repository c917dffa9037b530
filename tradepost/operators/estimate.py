"""Fair prices learned from the titles of priced listings.

A title names the product, among words that say little about its price.  Every
phrase of one to four words is judged by the prices of the listings that hold
it: the closer they lie together, the better the phrase names a product.  A
listing is worth the median price of its best phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepost.functions import text as X

# Longest phrase in words, and priced listings that a phrase needs to count.
WORDS, SUPPORT = 4, 20
# How much wider a phrase's prices may truly spread than those of n listings show, times sqrt(n).
DOUBT = 2.0
# From so many priced rows on, a fifth of them is held out to measure the error.
MEASURED = 5000


def phrases(title: Column) -> Column:
    """Distinct phrases of a title, in lower case with single spaces."""
    words = F.filter(F.split(F.lower(X.normalize_title(title)), " "), lambda w: w != "")
    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(1), F.lit(WORDS)), lambda n: F.transform(
        F.filter(F.transform(words, lambda w, at: at), lambda at: at + n <= F.size(words)),
        lambda at: F.array_join(F.slice(words, at + 1, n), " ")))))


def estimate_prices(listings: DataFrame) -> DataFrame:
    """``url``, ``price_numeric``, ``estimate`` and ``held_out`` of every listing.

    Rows with a price above 0 are learned from.  If there are ``MEASURED`` or
    more, those whose URL has a CRC-32 divisible by 5 are held out.  Titles
    without a known phrase are worth the median of all; without any price there
    are no estimates.
    """
    priced = F.col("price_numeric") > 0
    enough = listings.agg(F.count_if(priced) >= MEASURED).scalar()
    rows = listings.select("url", "title", "price_numeric",
                           F.coalesce(priced & enough & (F.crc32("url") % 5 == 0), F.lit(False)).alias("held_out"))
    price = F.col("price_numeric").cast("double").alias("price")
    learning = rows.where(priced & ~F.col("held_out")).select("title", price)
    quartile = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    known = (learning.select(F.explode(phrases(F.col("title"))).alias("phrase"), "price").groupBy("phrase")
             .agg(F.count("*").alias("n"), quartile.alias("q")).where(F.col("n") >= SUPPORT)
             .select("phrase", (F.log(F.col("q")[2] / F.col("q")[0]) * (1 + DOUBT / F.sqrt("n"))).alias("spread"),
                     F.col("n"), F.col("q")[1].alias("price")))
    # An estimate depends on the title alone, so equal titles are looked up once.
    titles = rows.select("title").distinct().select("title", F.explode(phrases(F.col("title"))).alias("phrase"))
    best = titles.join(known, "phrase").groupBy("title").agg(
        F.min(F.struct("spread", (-F.col("n")).alias("n"), "phrase", "price"))["price"].alias("best"))
    overall = learning.agg(F.percentile("price", F.lit(0.5))).scalar()
    return rows.join(best, "title", "left").select("url", "price_numeric", F.coalesce("best", overall).alias("estimate"), "held_out")


def estimate_errors(listings: DataFrame, estimates: DataFrame) -> DataFrame:
    """One row: held-out listings, their mean absolute log error, and that of the median price of their phone model."""
    rows = listings.select("url", "phone_model").join(estimates, "url")
    price = F.col("price_numeric").cast("double")
    learning = rows.where("price_numeric > 0 and not held_out")
    models = learning.groupBy("phone_model").agg(F.percentile(price, F.lit(0.5)).alias("median"))
    overall = learning.agg(F.percentile(price, F.lit(0.5))).scalar()
    return rows.where("held_out").join(models, "phone_model", "left").agg(
        F.count("*").alias("held_out"), F.avg(F.abs(F.log(F.col("estimate") / price))).alias("error"),
        F.avg(F.abs(F.log(F.coalesce("median", overall) / price))).alias("model_median_error"))
