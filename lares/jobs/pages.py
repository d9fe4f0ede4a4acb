"""Jobs over fetched pages: result-page links and detail-page landing records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions.text import (
    neighbourhood_token as token_of,
    serialize_list as list_text,
    tokenize_address as tokens_of,
)
from lares.jobs.common import landing_rows, table
from lares.operators import crawl
from lares.operators import pages as P
from lares.plans import landing as landing_plan


def _search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.read_search_pages(table(spark, tables_dir, "search_pages"))


def _detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.read_detail_pages(table(spark, tables_dir, "detail_pages"))


def html_page_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of result pages from each search page's pager."""
    return P.page_count(_search(spark, tables_dir))


def page_url_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All result-page URLs of each crawl, from its first page."""
    return P.expand_page_urls(_search(spark, tables_dir))


def html_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing links of each search page in page order."""
    return P.listing_links(_search(spark, tables_dir)).select("page_id", "pos", "url")


def html_address_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address header text of each fetched detail page."""
    return _detail(spark, tables_dir).where(F.col("has_html")).select("page_id", "header")


def html_price_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price text of each fetched detail page, by class priority."""
    detail = _detail(spark, tables_dir).where(F.col("has_html"))
    return detail.select("page_id", P.price_fallback(detail).alias("price_raw"))


def html_feature_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature grid cells of each detail page, with their absent marker."""
    return P.feature_cells(_detail(spark, tables_dir))


def html_feature_negation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature strings of each detail page as the crawler stores them."""
    return P.feature_lists(_detail(spark, tables_dir))


def serialize_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's feature list as Python list text."""
    lists = P.feature_lists(_detail(spark, tables_dir))
    return lists.select("page_id", list_text("features").alias("features_raw"))


def tokenize_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address tokens of each distinct header text."""
    headers = _detail(spark, tables_dir).select("header").where(F.col("header").isNotNull()).distinct()
    return headers.select("header", tokens_of("header").alias("tokens"))


def neighbourhood_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact neighbourhood token of each distinct header text."""
    headers = _detail(spark, tables_dir).select("header").where(F.col("header").isNotNull()).distinct()
    return headers.select("header", token_of(tokens_of("header")).alias("neighbourhood_raw"))


def listing_record_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five-field landing record of each good detail page with a feature grid."""
    return P.assemble_records(_detail(spark, tables_dir)).drop("fetched_at")


def stamp_snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing records stamped with their fetch day as dd/MM/yyyy text."""
    return P.stamp_day(P.assemble_records(_detail(spark, tables_dir)))


def extraction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per detail page, each landing field that could not be extracted."""
    return P.extraction_errors(_detail(spark, tables_dir))


def join_detail_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each card link paired with its detail page fetched the same day."""
    links = P.listing_links(_search(spark, tables_dir))
    pairs = P.pair_links_with_pages(links, table(spark, tables_dir, "detail_pages"), same_day=True)
    return pairs.select("page_id", "pos", "url", "detail_page_id")


def crawl_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that a day's search pages showed but its landing files lack, and the step that lost them."""
    links = P.listing_links(_search(spark, tables_dir))
    return crawl.losses(links, _detail(spark, tables_dir), landing_rows(spark, tables_dir))


def recover_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that cleaning drops, completed from their file's day and their listing's page."""
    return crawl.recovered(landing_rows(spark, tables_dir), P.assemble_records(_detail(spark, tables_dir)))


def build_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily landing rows built from the fetched pages, written as one CSV folder per day."""
    from lares.session import scratch_path

    folder = scratch_path(spark, "landing")
    return landing_plan.build_landing(
        spark, table(spark, tables_dir, "search_pages"), table(spark, tables_dir, "detail_pages"), folder
    )
