"""Building daily landing rows from fetched result and detail pages.

For every card link of a day's result pages, the latest good fetch of the
linked detail page up to the end of that day supplies the record; the rows
are written as one headed CSV folder per day (only that day's folder is
replaced) and per-page extraction errors are reported alongside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions.text import format_snapshot_date
from lares.operators import pages as P
from lares.operators.clean import stage
from lares.schemas import LANDING_COLUMNS
from lares.session import ensure_checkpoint_dir
from lares.sources import csv as csv_io


def landing_rows_from_pages(
    search_pages: DataFrame, detail_pages: DataFrame, sel: P.Selectors = P.DEFAULT_SELECTORS
) -> tuple[DataFrame, DataFrame]:
    """Landing rows in the crawler's six-field shape, and the detail pages' extraction errors.

    Each detail page is parsed once and staged; both outputs read that.
    """
    links = P.listing_links(P.read_search_pages(search_pages, sel), sel)
    detail = stage(P.read_detail_pages(detail_pages, sel))
    records = P.assemble_records(detail)
    pairs = P.pair_links_with_pages(links, detail_pages, same_day=False)
    rows = pairs.join(records.withColumnRenamed("page_id", "detail_page_id").drop("url", "fetched_at"), "detail_page_id")
    landing = rows.select(format_snapshot_date(F.col("day")).alias("snapshot_date"), *LANDING_COLUMNS[1:])
    return landing, P.extraction_errors(detail)


def build_landing(
    spark: SparkSession,
    search_pages: DataFrame,
    detail_pages: DataFrame,
    folder: str,
    sel: P.Selectors = P.DEFAULT_SELECTORS,
) -> DataFrame:
    """Write one headed CSV folder per crawl day under ``folder``; return the rows written.

    The page parse is checkpointed once so the CSV write and the returned rows
    come from the same extraction.
    """
    ensure_checkpoint_dir(spark)
    landing, errors = landing_rows_from_pages(search_pages, detail_pages, sel)
    staged = landing.checkpoint(eager=True)
    csv_io.write_landing(staged.withColumn("day", F.col("snapshot_date")), folder, by="day")
    errors.write.mode("overwrite").parquet(f"{folder.rstrip('/')}_errors")
    return staged
