"""Shared pieces of the ready-made jobs: reading input tables and lazy layer plans.

A job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per input (``landing_rows.parquet``, ``gazetteer.parquet``, ...), and
returns a DataFrame. Jobs that only read a layer's rows build them as one lazy
plan from the input tables, so Catalyst sees and optimizes the whole chain.
Jobs that need ids stage the rows before numbering them, and jobs whose point is
storage write real layers, both under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.operators import clean, geo, recommend
from lares.plans import layers
from lares.schemas import LANDING_COLUMNS, TRUST
from lares.session import scratch_path

# The flagship buyer: any neighbourhood, unfurnished, with these ceilings.
FLAGSHIP = recommend.Profile(
    max_price=1500000,
    max_area_m2=120,
    max_bedrooms=3,
    max_suites=2,
    max_parking=2,
    max_bathrooms=3,
    max_balconies=2,
    max_metro_m=700,
    furnished=False,
)

# Last day of the first trust run in the two-run increments.
FIRST_RUN_CUTOFF = dt.date(2023, 4, 30)

NEIGHBOURHOOD_OF_INTEREST = "Vila Aurora"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The crawler's landing lines with their file name and arrival time."""
    return table(spark, tables_dir, "landing_rows")


def landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six landing columns, as the daily CSV files hold them."""
    return landing_rows(spark, tables_dir).select(*LANDING_COLUMNS)


def raw_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.landing_to_raw(landing(spark, tables_dir))


def context_plan(spark: SparkSession, tables_dir: str, until: dt.date | None = None) -> DataFrame:
    raw = raw_plan(spark, tables_dir)
    if until is not None:
        raw = raw.where(F.col("snapshot_date") <= F.lit(until))
    return clean.raw_to_context(raw)


def context_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context without ids, as a lazy plan."""
    return clean.context_rows(raw_plan(spark, tables_dir))


def located_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of a first trust run without ids, as a lazy plan."""
    return geo.attach_best(context_rows(spark, tables_dir), candidates(spark, tables_dir))


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo.best_candidates(table(spark, tables_dir, "gazetteer"))


def empty_trust(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], TRUST)


def trust_plan(spark: SparkSession, tables_dir: str, until: dt.date | None = None) -> DataFrame:
    """First trust run from an empty trust, with ids; its rows are staged before they are numbered."""
    context = context_plan(spark, tables_dir, until)
    return layers.trust_batch(context, empty_trust(spark), candidates(spark, tables_dir))


def serving_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.serving_view(located_rows(spark, tables_dir))


def first_trust_run(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str, str]:
    """A first trust run from an empty trust into fresh copies; the batch and both paths."""
    root = scratch_path(spark, "trust")
    trust_path, flat_path = f"{root}/trust", f"{root}/trust_flat"
    batch = layers.run_trust_increment(
        spark, context_plan(spark, tables_dir), candidates(spark, tables_dir), trust_path, flat_path
    )
    return batch, trust_path, flat_path


def two_runs(spark: SparkSession, tables_dir: str, scope: str, name: str) -> tuple[DataFrame, DataFrame, str, str]:
    """Run 1 (days up to the cut-off) then run 2 (all days) of the trust increment.

    Returns both staged batches and the two trust copies' paths.
    """
    root = scratch_path(spark, name)
    trust_path, flat_path = f"{root}/trust", f"{root}/trust_flat"
    cands = candidates(spark, tables_dir)
    first = layers.run_trust_increment(
        spark, context_plan(spark, tables_dir, FIRST_RUN_CUTOFF), cands, trust_path, flat_path
    )
    second = layers.run_trust_increment(
        spark, context_plan(spark, tables_dir), cands, trust_path, flat_path, scope
    )
    return first, second, trust_path, flat_path
