"""Layer builds: landing to raw, raw to context, context to trust.

Each build reads the previous layer's written output, so a stopped run can
be started again from any layer. Raw and context are replaced in full; trust
is appended to, in a partitioned copy (the truth) and a flat copy that is
checked against it and rebuilt from it when they differ.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.operators import clean, geo
from lares.schemas import TRUST, TRUST_COLUMNS
from lares.session import join_path, scratch_path
from lares.sources import csv as csv_io
from lares.sources import ledger
from lares.sources import parquet as pq

SCOPES = ("new_addresses", "new_rows")


@dataclass(frozen=True)
class LayerPaths:
    """Where each layer lives; any Hadoop URI works."""

    landing: str
    raw: str
    context: str
    trust: str
    trust_flat: str

    @classmethod
    def under(cls, root: str) -> "LayerPaths":
        return cls(
            landing=join_path(root, "landing"),
            raw=join_path(root, "raw"),
            context=join_path(root, "context"),
            trust=join_path(root, "trust"),
            trust_flat=join_path(root, "trust_flat"),
        )


# ---- raw ------------------------------------------------------------------


def build_raw(spark: SparkSession, landing_folder: str, raw_path: str) -> DataFrame:
    """Reload all landing CSV lines into raw, replacing it; returns the days loaded."""
    landing = csv_io.read_landing(spark, landing_folder)
    raw = clean.landing_to_raw(landing)
    pq.overwrite_partitioned(raw, raw_path)
    return clean.distinct_days(pq.read_layer(spark, raw_path))


# ---- context --------------------------------------------------------------


def build_context(spark: SparkSession, raw_path: str, context_path: str) -> dict:
    """Rebuild context from raw, replacing it.

    The price versions are staged once before numbering (see
    :func:`lares.operators.clean.stage`); context itself is written once.
    Returns row counts before and after the de-duplication, gathered with
    ``observe`` while staging rather than by extra passes.
    """
    from pyspark.sql.observation import Observation

    raw = pq.read_layer(spark, raw_path)
    before, after = Observation("complete"), Observation("versions")
    complete = clean.complete_versions(raw).observe(before, F.sum("sightings").alias("rows"))
    versions = clean.dedupe_versions(complete, tie_columns=["features_raw"], weight="sightings").drop("seen")
    versions = clean.stage(versions.observe(after, F.count(F.lit(1)).alias("rows")))
    context = clean.cast_context(clean.assign_ids(versions, key_cols=clean.VERSION_KEY))
    pq.overwrite_partitioned(context, context_path)
    return {"complete": before.get["rows"], "context": after.get["rows"]}


def read_context(spark: SparkSession, context_path: str) -> DataFrame:
    from lares.schemas import CONTEXT_COLUMNS

    return pq.read_layer(spark, context_path, CONTEXT_COLUMNS)


# ---- trust ----------------------------------------------------------------


def _next_id(trust: DataFrame) -> int:
    top = trust.agg(F.max("id")).first()[0]
    return 0 if top is None else int(top) + 1


def trust_batch(
    context: DataFrame,
    trust: DataFrame,
    candidates: DataFrame,
    scope: str = "new_addresses",
    start_id: int = 0,
) -> DataFrame:
    """The rows one trust run appends, with coordinates and fresh ids.

    ``new_addresses`` appends only rows at addresses that had no coordinates
    before (each pending address is geocoded once). ``new_rows`` also appends
    new listings and prices at known addresses, reusing stored coordinates;
    a row counts as known when trust has one equal on url, address, price and
    day, NULLs equal.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {SCOPES}")
    pending = geo.pending_addresses(context, trust)
    resolved = geo.geocode(pending, candidates).where(F.col("lat").isNotNull())
    if scope == "new_addresses":
        rows = geo.attach(context, resolved)
    else:
        points = geo.known_coordinates(trust).unionByName(resolved.select("address", "lat", "lon"))
        seen = trust.select(
            *[F.col(c).alias(f"_t_{c}") for c in ("url", "address", "price", "snapshot_date")]
        )
        same = None
        for c in ("url", "address", "price", "snapshot_date"):
            eq = F.col(c).eqNullSafe(F.col(f"_t_{c}"))
            same = eq if same is None else same & eq
        fresh = context.join(seen, same, "left_anti")
        rows = geo.attach(fresh, points)
    staged = clean.stage(rows.drop("id"))
    numbered = clean.assign_ids(staged, key_cols=["url", "address", "price", "lat", "lon"], start=start_id)
    return numbered.select(*TRUST_COLUMNS)


def repair_flat_copy(spark: SparkSession, trust_path: str, flat_path: str) -> bool:
    """Bring the flat trust copy in line with the partitioned one; returns whether it differed.

    The ledgers of both copies tell which batches may differ, and only these are
    read; while all are sound, no row is. Rows that only the flat copy lacks are
    appended. If it holds rows that trust does not, it is written anew.
    """
    doubt, kept = ledger.in_doubt(spark, (trust_path, flat_path))
    if doubt is None:
        return False
    trust, flat = (pq.read_optional(spark, path, TRUST) for path in (trust_path, flat_path))
    sound = flat.where(doubt).exceptAll(trust.where(doubt)).isEmpty()
    staged = clean.stage(trust.where(doubt).exceptAll(flat.where(doubt)) if sound else trust).select(*TRUST_COLUMNS)
    changed = not sound or not staged.isEmpty()
    if changed:
        staged.write.mode("append" if sound else "overwrite").parquet(flat_path)
    for path, entries in zip((trust_path, flat_path), kept):
        ledger.keep_entries(spark, path, entries if sound else [])
        repaired = pq.read_optional(spark, path, TRUST)
        ledger.note_batch(spark, path, repaired.where(doubt) if sound else repaired)
    return changed


def append_batch(
    spark: SparkSession, batch: DataFrame, trust_path: str, flat_path: str, days: list[dt.date] | None = None
) -> None:
    """Append a stored batch to both trust copies, day by day if ``days`` are given, and note it in their ledgers."""
    for part in [batch.where(F.col("snapshot_date") == F.lit(day)) for day in days] if days else [batch]:
        pq.append_partitioned(part, trust_path)
        pq.append_flat(part, flat_path)
    for path in (trust_path, flat_path):
        ledger.note_batch(spark, path, batch)


def run_trust_increment(
    spark: SparkSession,
    context: DataFrame,
    candidates: DataFrame,
    trust_path: str,
    flat_path: str,
    scope: str = "new_addresses",
) -> DataFrame:
    """One trust run: geocode what is pending, append the batch to both trust copies.

    The batch is computed once and staged, so both appends write the same rows
    and the staged copy is what is returned. Only a missing trust path means an
    empty trust. When nothing resolves, nothing is written. A run stopped
    between the two appends is completed by the next one, which finds a batch that
    one ledger lacks and adds its rows to the flat copy.
    """
    repair_flat_copy(spark, trust_path, flat_path)
    trust = pq.read_optional(spark, trust_path, TRUST)
    batch = trust_batch(context, trust, candidates, scope, _next_id(trust))
    staged = scratch_path(spark, "trust-batch")
    batch.write.parquet(staged)
    staged_df = spark.read.schema(TRUST).parquet(staged).select(*TRUST_COLUMNS)
    if staged_df.isEmpty():
        return staged_df
    append_batch(spark, staged_df, trust_path, flat_path)
    return staged_df


def read_trust(spark: SparkSession, trust_path: str) -> DataFrame:
    return pq.read_optional(spark, trust_path, TRUST)


# ---- whole runs -----------------------------------------------------------


def daily_refresh(
    spark: SparkSession,
    paths: LayerPaths,
    candidates: DataFrame,
    scope: str = "new_addresses",
) -> DataFrame:
    """Landing to raw, raw to context, context to trust, in that order; returns the batch.

    Every layer reads the written output of the one before, so the run can
    be stopped and started again at any layer.
    """
    build_raw(spark, paths.landing, paths.raw)
    build_context(spark, paths.raw, paths.context)
    context = read_context(spark, paths.context)
    return run_trust_increment(spark, context, candidates, paths.trust, paths.trust_flat, scope)


def replay_days(
    spark: SparkSession,
    raw: DataFrame,
    candidates: DataFrame,
    trust_path: str,
    flat_path: str,
) -> DataFrame:
    """Replay the daily trust increment (new_addresses scope) day by day.

    On day d the daily run rebuilds context from rows dated up to d and appends
    the rows at addresses trust has no point for. With a fixed gazetteer an
    address that resolves does so on the first day it occurs in context, and
    all of its context rows up to then are dated that day, so day d's batch is
    exactly the context rows dated d at addresses first seen on d that resolve.
    The batches are therefore computed once, in one plan over all days, and
    then appended day by day in order, each day's batch before the next, with
    ids unique across days. Addresses that trust already holds are left out, so
    a replay can be repeated; if one was stopped between the two copies, the flat
    one is completed first. Returns the final trust.
    """
    repair_flat_copy(spark, trust_path, flat_path)
    context = clean.raw_to_context(raw)
    first_seen = context.groupBy("address").agg(F.min("snapshot_date").alias("snapshot_date"))
    resolved = geo.geocode(first_seen.select("address"), candidates).where(F.col("lat").isNotNull())
    rows = geo.attach(context.join(first_seen, ["address", "snapshot_date"]), resolved)
    trust = read_trust(spark, trust_path)
    rows = rows.join(trust.select("address").distinct(), "address", "left_anti")
    numbered = clean.assign_ids(clean.stage(rows.drop("id")), key_cols=["url", "address", "price"], start=_next_id(trust))
    staged = scratch_path(spark, "daily-batches")
    pq.overwrite_partitioned(numbered.select(*TRUST_COLUMNS), staged)  # by day, so that each append reads its own
    batches = pq.read_optional(spark, staged, TRUST)
    days = [r[0] for r in batches.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    if days:
        append_batch(spark, batches, trust_path, flat_path, days)
    return read_trust(spark, trust_path)
