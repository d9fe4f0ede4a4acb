"""Jobs that attach coordinates: gazetteer and reply lookups, trust runs and outline checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.jobs.common import (
    FIRST_RUN_CUTOFF,
    candidates,
    context_plan,
    context_rows,
    first_trust_run,
    landing_rows,
    located_rows,
    raw_plan,
    table,
    trust_plan,
    two_runs,
)
from lares.operators import clean, geo
from lares.plans import layers
from lares.schemas import LANDING_COLUMNS, TRUST_COLUMNS
from lares.session import scratch_path

# Files from this time on reach only the second of two replays.
LATE_FILES_FROM = dt.datetime(2023, 4, 16)


def best_geocode_candidate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gazetteer's top point for each search text."""
    return candidates(spark, tables_dir)


def geocode_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct context address with its query and best gazetteer point (NULL if none)."""
    addresses = geo.distinct_addresses(context_rows(spark, tables_dir))
    return geo.geocode(addresses, candidates(spark, tables_dir))


def build_trust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First geocoding run from an empty trust, appended to both trust copies."""
    _, trust_path, _ = first_trust_run(spark, tables_dir)
    return layers.read_trust(spark, trust_path)


def trust_increment_new_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second run's batch when only rows at newly geocoded addresses are appended."""
    _, second, _, _ = two_runs(spark, tables_dir, "new_addresses", "increment-addresses")
    return second


def trust_increment_new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second run's batch when new rows at known addresses are appended too."""
    _, second, _, _ = two_runs(spark, tables_dir, "new_rows", "increment-rows")
    return second


def attach_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second-run context rows at newly resolved addresses, with their points (before ids)."""
    trust1 = trust_plan(spark, tables_dir, FIRST_RUN_CUTOFF)
    context = context_plan(spark, tables_dir)
    pending = geo.pending_addresses(context, trust1)
    resolved = geo.geocode(pending, candidates(spark, tables_dir))
    return geo.attach(context, resolved).select("url", "address", "snapshot_date", "price", "lat", "lon")


def lookup_known_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every context row with the coordinates trust already holds for its address."""
    trust1 = trust_plan(spark, tables_dir, FIRST_RUN_CUTOFF)
    rows = geo.lookup_known(context_plan(spark, tables_dir), trust1)
    return rows.select("url", "address", "snapshot_date", "price", "known", "lat", "lon")


def pending_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context addresses that the first trust run has no coordinates for."""
    trust1 = trust_plan(spark, tables_dir, FIRST_RUN_CUTOFF)
    return geo.pending_addresses(context_plan(spark, tables_dir), trust1)


def replay_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trust after running the daily increment once per day over the whole period."""
    root = scratch_path(spark, "replay")
    trust = layers.replay_days(
        spark, raw_plan(spark, tables_dir), candidates(spark, tables_dir), f"{root}/trust", f"{root}/trust_flat"
    )
    return trust.select("snapshot_date", "url", "address", "price", "lat", "lon")


def replay_on_existing_trust(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trust after a replay of the files that had arrived by the cut-off, then one of all files on top of it."""
    rows = landing_rows(spark, tables_dir)
    root = scratch_path(spark, "replay-again")
    for arrived in (rows.where(F.col("arrived_at") < F.lit(LATE_FILES_FROM)), rows):
        raw = clean.landing_to_raw(arrived.select(*LANDING_COLUMNS))
        trust = layers.replay_days(
            spark, raw, candidates(spark, tables_dir), f"{root}/trust", f"{root}/trust_flat"
        )
    return trust.select("snapshot_date", "url", "address", "price", "lat", "lon")


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run end to end from landing files, starting from an empty trust."""
    from lares.jobs.storage import export_landing

    root = scratch_path(spark, "daily-refresh")
    paths = layers.LayerPaths.under(root)
    export_landing(spark, tables_dir, paths.landing)
    layers.daily_refresh(spark, paths, candidates(spark, tables_dir))
    return layers.read_trust(spark, paths.trust).select(*TRUST_COLUMNS)


def within_city_outline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trust rows whose point lies inside the city outline."""
    trust = located_rows(spark, tables_dir).select("url", "address", "snapshot_date", "price", "lat", "lon")
    return geo.within_outline(trust, table(spark, tables_dir, "district_outlines"), outline_id=0)


def locate_in_outlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct trust point with every outline that contains it."""
    points = located_rows(spark, tables_dir).select("address", "lat", "lon").distinct()
    hits = geo.locate(points, table(spark, tables_dir, "district_outlines"))
    return hits.select("address", "lat", "lon", F.col("outline_id").cast("int"), "name")


# ---- logged replies -------------------------------------------------------


def decode_geocode_reply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged reply's first hit as 'lat,lon' text."""
    return geo.decode_replies(table(spark, tables_dir, "geocode_replies")).select("reply_id", "coord_text")


def split_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged reply's first hit as two doubles."""
    return geo.decode_replies(table(spark, tables_dir, "geocode_replies")).select("reply_id", "lat", "lon")


def drop_failed_geocodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged replies that give a usable point."""
    replies = table(spark, tables_dir, "geocode_replies")
    return geo.usable_replies(replies).select("reply_id", "query", "lat", "lon")


def geocode_from_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context addresses resolved from the latest usable logged reply of their query."""
    addresses = geo.distinct_addresses(context_rows(spark, tables_dir))
    return geo.geocode_from_replies(addresses, table(spark, tables_dir, "geocode_replies"))


# DuckDB statement of best_geocode_candidate: the smallest-rank point per query.
BEST_CANDIDATE_SQL = """
SELECT query, arg_min(lat, rank) AS lat, arg_min(lon, rank) AS lon
FROM gazetteer
GROUP BY query
"""
