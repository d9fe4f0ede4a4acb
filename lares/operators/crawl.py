"""Checks of the crawl itself: listings it showed but didn't land, and landing rows that its pages can complete.

Both ask for a page of a listing as it stood at the end of some day. Pages are
first reduced to the latest of each listing and day, so a listing's history is
never longer than the days of the crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lares.functions.text import parse_snapshot_date
from lares.operators.clean import HEADER_URL, computed_once
from lares.operators.market import missing_fields

FILE_DAY = r"webscraping([0-9]{2}-[0-9]{2}-[0-9]{4})\.csv\z"

# Landing fields that a listing's page can supply.
PAGE_FIELDS = ["address_raw", "neighbourhood_raw", "price_raw"]


def file_day(file_name: str) -> Column:
    """The day a landing file's name ends in; NULL without one, or if there is no such day."""
    return F.try_to_date(F.nullif(F.regexp_extract(file_name, FILE_DAY, 1), F.lit("")), "dd-MM-yyyy")


def latest_by(asked: DataFrame, pages: DataFrame, value: Column) -> DataFrame:
    """For each distinct url and day asked for, the largest ``value`` of the url's pages fetched up to that day.

    ``latest`` is NULL where there is no such page.
    """
    fetched = pages.groupBy("url", F.to_date("fetched_at").alias("day")).agg(F.max(value).alias("latest"))
    days = fetched.withColumn("asked", F.lit(False)).unionByName(
        asked.select("url", "day").distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True
    )
    so_far = Window.partitionBy("url").orderBy("day")  # takes in all rows of the same day
    return days.select("url", "day", "asked", F.max("latest").over(so_far).alias("latest")).where("asked").drop("asked")


def losses(links: DataFrame, detail: DataFrame, landing_rows: DataFrame, ok_status: int = 200) -> DataFrame:
    """Listings that a day's search pages link to but its landing files lack, with the step that lost them.

    The step is 'not fetched', 'fetch failed', 'no features' (the latest good page
    has no feature grid) or 'not written' (the page gives a record).
    """
    shown = links.select("url", F.to_date("fetched_at").alias("day")).distinct()
    landed = landing_rows.select("url", file_day("file_name").alias("day"))
    lost = shown.join(landed, ["url", "day"], "left_anti")
    page = F.struct(
        F.coalesce(F.col("status") == ok_status, F.lit(False)).alias("good"),
        "fetched_at",
        "page_id",
        F.coalesce("has_grid", F.lit(False)).alias("has_features"),
    )
    step = (
        F.when(F.col("latest").isNull(), "not fetched")
        .when(~F.col("latest.good"), "fetch failed")
        .when(~F.col("latest.has_features"), "no features")
        .otherwise("not written")
    )
    return latest_by(lost, detail, page).select("url", "day", step.alias("step"))


def recovered(landing_rows: DataFrame, records: DataFrame) -> DataFrame:
    """Rows that cleaning drops but keeps once their gaps are filled, with the names of the filled columns.

    An unreadable day is taken from the file's name; a missing address,
    neighbourhood or price from the listing's latest record up to that day
    (``records`` as :func:`lares.operators.pages.assemble_records` gives them).
    Text that is present is never replaced. Repeated rows stay repeated.
    """
    stated = parse_snapshot_date("snapshot_date")
    gaps = landing_rows.where((F.col("url") != HEADER_URL) & (F.size(missing_fields(stated)) > 0))
    dated = gaps.select(
        F.coalesce(stated, file_day("file_name")).alias("day"), stated.isNull().alias("undated"),
        "url", *PAGE_FIELDS, "features_raw",
    ).where("day is not null")
    page = F.struct("fetched_at", "page_id", *PAGE_FIELDS)
    lacking = dated.where(" or ".join(f"{name} is null" for name in PAGE_FIELDS))
    found = dated.join(latest_by(lacking, records, page), ["url", "day"], "left")
    was_filled = {"snapshot_date": F.col("undated")}
    was_filled |= {name: F.col(name).isNull() & F.col(f"latest.{name}").isNotNull() for name in PAGE_FIELDS}
    names = F.array_compact(F.array(*[F.when(filled, F.lit(name)) for name, filled in was_filled.items()]))
    whole = computed_once(found.select(
        F.col("day").alias("snapshot_date"), "url",
        *[F.coalesce(name, f"latest.{name}").alias(name) for name in PAGE_FIELDS],
        "features_raw", names.alias("filled"),
    ))
    return whole.where(F.size(missing_fields(F.col("snapshot_date"))) == 0)
