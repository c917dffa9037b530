"""Jobs reading stored search and detail pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradepost.catalog import read_table
from tradepost.functions import text as X
from tradepost.operators import extract


def listing_links(spark: SparkSession, base: str) -> DataFrame:
    """Every item link of the stored search pages, in document order."""
    return extract.listing_links(read_table(spark, base, "search_pages"))


def canonical_url(spark: SparkSession, base: str) -> DataFrame:
    """Item links with their canonical listing URL."""
    links = listing_links(spark, base)
    return links.withColumn("url", X.canonical_url("href", extract.SITE_ORIGIN))


def card_title_image(spark: SparkSession, base: str) -> DataFrame:
    """Title and image of each card, from the link's first span and image."""
    cards = extract.read_cards(read_table(spark, base, "search_pages"))
    return cards.select("page_id", "pos", "title", "image_url")


def _complete_cards(spark: SparkSession, base: str) -> DataFrame:
    boxes = extract.read_boxes(read_table(spark, base, "search_pages"))
    return extract.card_fields(boxes, extract.COMPLETE)


def card_price_text(spark: SparkSession, base: str) -> DataFrame:
    """Price text of each card under the complete profile's currency marker."""
    return _complete_cards(spark, base).select("page_id", "pos", "price")


def card_location(spark: SparkSession, base: str) -> DataFrame:
    """Location text of each card under the complete profile's place words."""
    return _complete_cards(spark, base).select("page_id", "pos", "location")


def listing_records(spark: SparkSession, base: str) -> DataFrame:
    """Complete-profile listing records with provenance."""
    return extract.listing_records(read_table(spark, base, "search_pages"),
                                   read_table(spark, base, "search_runs"), extract.COMPLETE)


def detail_condition(spark: SparkSession, base: str) -> DataFrame:
    """Item condition of each stored detail page: label, then keyword span, then Open Graph word."""
    return extract.detail_condition(read_table(spark, base, "detail_pages"))


def detail_description(spark: SparkSession, base: str) -> DataFrame:
    """Description of each stored detail page: meta tag, Open Graph, then first long text block; at most 500 characters."""
    return extract.detail_description(read_table(spark, base, "detail_pages"))


def enrich_with_details(spark: SparkSession, base: str) -> DataFrame:
    """Raw listings with condition and description from their newest detail page."""
    return extract.enrich_with_details(read_table(spark, base, "listings_raw"),
                                       read_table(spark, base, "detail_pages"))


def detailed_listing_records(spark: SparkSession, base: str) -> DataFrame:
    """Detailed-profile records joined with their detail pages."""
    records = extract.listing_records(read_table(spark, base, "search_pages"),
                                      read_table(spark, base, "search_runs"), extract.DETAILED)
    return extract.enrich_with_details(records, read_table(spark, base, "detail_pages"))
