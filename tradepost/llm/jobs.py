"""One function per text job: ``(spark, folder)`` over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepost.catalog import table_path
from tradepost.llm import (bpe, byte_bpe, decontamination, language, near_duplicates, packing, secrets, toxicity,
                           url_filter, vector_search)

# Site rules of the crawl, most general first.
SITE_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
              ("net/es/", "block"), ("net/fr/", "block")]
# Kinds of sites that are blocked wherever no site rule decides.
PATTERN_RULES = [
    ("casinos", r"^([^/]*[.-])?casino[.-]", ["casino"], "block"),
    ("free-bets", r"^([^/]*\.)?free-bets\.", ["free", "bets"], "block"),
    ("cheap-pills", r"^([^/]*\.)?cheap-pills\.", ["cheap", "pills"], "block"),
    ("ads-track", r"^([^/]*\.)?ads-track(er|ing)?\.", ["ads"], "block"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _bucket(count: int) -> F.Column:
    """Remainder of the document id's CRC-32, which splits training from held-out rows."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the crawl's URL rules on every page."""
    rules = url_filter.site_rules(spark, SITE_RULES).unionByName(url_filter.pattern_rules(spark, PATTERN_RULES))
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).drop("url")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the credentials in every document.

    ``base_sha256`` digests the spans of the fixed patterns, ``spans`` lists
    all, both as ``kind:start:end`` joined by commas.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    formats = secrets.learn_formats(secrets.labelled_credentials(docs))
    found = docs.select("doc_id", secrets.secret_spans(F.col("text"), formats, docs).alias("found"))

    def joined(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("found", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a fifth of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(_bucket(5) != 0)
    model = toxicity.train(docs, labels)
    scored = docs.select("doc_id", toxicity.toxicity(F.col("text"), model, docs).alias("found"))
    return scored.select("doc_id", F.coalesce(_bucket(5) == 0, F.lit(False)).alias("held_out"), "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("found.sentences").alias("toxic_sentences"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=2, percent=80)


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of their decoding."""
    return bpe.digests(_table(spark, folder, "documents").select("doc_id", "text"), bpe.tokenizer_path())


def tokenize_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's byte-level token ids, and digest of the bytes they stand for."""
    tokenizer = byte_bpe.tokenizer_path()
    encoded = byte_bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the benchmark, with the item."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors by inner product for every hundredth embedding."""
    vectors = _table(spark, folder, "embeddings").select(
        "vec_id", vector_search.quantized(F.col("embedding")).alias("vector"))
    return vector_search.top_products(vectors, F.col("vec_id") % 100 == 0)


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of 2,048 token ids."""
    return packing.packed_tokens(_table(spark, folder, "documents"))


def label_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw a quarter of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(_bucket(4) != 2))
    found = docs.select("doc_id", language.language(F.col("text"), model, docs).alias("found"))
    return found.select("doc_id", F.coalesce(_bucket(4) == 2, F.lit(False)).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), "found.score", F.col("found.parts").alias("parts"))
