"""Cleaning steps from landing rows to the context layer.

The order of the steps matters and is kept: prices and bedrooms stay text
until after incomplete rows are dropped and versions are de-duplicated, so a
listing with an unreadable price survives as NULL while one that never states
its furnishing is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lares.functions.parsers import (
    feature_columns,
    parse_address,
    parse_neighbourhood,
    price_text,
    strict_int,
)
from lares.functions.text import parse_snapshot_date
from lares.schemas import CONTEXT_COLUMNS, FEATURE_COLUMNS, LANDING_COLUMNS
from lares.session import scratch_path

HEADER_URL = "Link_Apto"
VERSION_KEY = ["url", "address", "price_text"]

# Columns of a parsed row before the casts (drop_incomplete's output).
PARSED_COLUMNS = ["snapshot_date", "url", "address", "neighbourhood", "price_text", *FEATURE_COLUMNS]


def drop_repeated_headers(landing: DataFrame, label: str = HEADER_URL) -> DataFrame:
    """Remove header lines a restarted crawl left among the data; NULL links stay."""
    return landing.where(~F.col("url").eqNullSafe(F.lit(label)))


def landing_to_raw(landing: DataFrame, label: str = HEADER_URL) -> DataFrame:
    """Raw rows: header lines removed, the day typed as a date, all else text as it came."""
    rows = drop_repeated_headers(landing, label)
    return rows.select(
        parse_snapshot_date("snapshot_date").alias("snapshot_date"), *LANDING_COLUMNS[1:]
    )


def distinct_days(raw: DataFrame) -> DataFrame:
    """The days loaded into raw (NULL days left out)."""
    return raw.select("snapshot_date").where(F.col("snapshot_date").isNotNull()).distinct()


def with_price_text(raw: DataFrame) -> DataFrame:
    """Raw rows that have a price, with the cleaned price text added (still text)."""
    return raw.where(F.col("price_raw").isNotNull()).withColumn("price_text", price_text("price_raw"))


def enrich(df: DataFrame, features_col: str = "features_raw") -> DataFrame:
    """Add the eleven feature attributes parsed from the feature text, in one projection."""
    return df.withColumns(feature_columns(features_col))


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, whose columns later steps take as values instead of copying their expressions.

    The optimizer moves filters below a projection and derives further filters
    from each other, and every copy repeats the whole parsing expression. That
    takes seconds to plan and parses texts more than once. It doesn't look through
    a generator, so one that gives exactly one row per row keeps the values apart.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def parse_rows(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Priced raw rows with address, neighbourhood and features parsed; feature text kept for tie-breaks."""
    priced = with_price_text(raw)
    parsed = enrich(priced).withColumns(
        {
            "address": parse_address("address_raw"),
            "neighbourhood": parse_neighbourhood("neighbourhood_raw"),
        }
    )
    return computed_once(parsed.select(*PARSED_COLUMNS, "features_raw", *carry))


# Every parsed column is a function of these texts alone.
SIGHTING_TEXTS = ["url", "address_raw", "neighbourhood_raw", "price_raw", "features_raw"]


def collapse_sightings(raw: DataFrame) -> DataFrame:
    """One row per distinct dated, priced text tuple: its first day and how many lines carried it.

    A listing is seen on most days of its life with the same texts, so this
    aggregate (combined map-side before its shuffle) shrinks the input to the
    parsers from daily sightings to distinct versions. Rows without a day or a
    price are left out here because the later steps drop them anyway.
    """
    dated = raw.where(F.col("snapshot_date").isNotNull() & F.col("price_raw").isNotNull())
    return dated.groupBy(*SIGHTING_TEXTS).agg(
        F.min("snapshot_date").alias("snapshot_date"), F.count(F.lit(1)).alias("sightings")
    )


def complete_versions(raw: DataFrame) -> DataFrame:
    """Parsed, complete rows of each distinct text tuple, with their sighting counts."""
    return drop_incomplete(parse_rows(collapse_sightings(raw), carry=("sightings",)))


def versions_from_raw(raw: DataFrame) -> DataFrame:
    """Price versions with ``seen``: parse each distinct text tuple once, then de-duplicate."""
    return dedupe_versions(complete_versions(raw), tie_columns=["features_raw"], weight="sightings")


def drop_incomplete(parsed: DataFrame) -> DataFrame:
    """Keep rows with no NULL in any parsed column, before any cast."""
    return parsed.na.drop(how="any", subset=PARSED_COLUMNS)


def dedupe_versions(
    complete: DataFrame, tie_columns: list[str] | None = None, weight: str | None = None
) -> DataFrame:
    """One row per (url, address, price_text): the earliest day, then the smallest tie columns.

    Adds ``seen``, the number of rows folded into each version (the sum of
    ``weight`` when rows stand for several lines). Written as an aggregate so
    repeated sightings collapse map-side before the shuffle.
    """
    rest = [c for c in complete.columns if c not in VERSION_KEY and c not in ("snapshot_date", weight)]
    order = ["snapshot_date", *(tie_columns or []), *[c for c in rest if c not in (tie_columns or [])]]
    seen = F.sum(weight) if weight else F.count(F.lit(1))
    # The key is read from the aggregate too: later filters on it would otherwise move below the
    # aggregate and parse every text again.
    first = complete.groupBy(*VERSION_KEY).agg(F.min(F.struct(*order, *VERSION_KEY)).alias("first"), seen.alias("seen"))
    return first.select(*[F.col(f"first.{c}").alias(c) for c in (*VERSION_KEY, *order)], "seen")


def assign_ids(
    df: DataFrame,
    day_col: str = "snapshot_date",
    key_cols: list[str] | None = None,
    start=0,
    buckets: int | None = None,
) -> DataFrame:
    """Number rows 0..n-1 (plus ``start``) so that a later day always gets smaller ids.

    Rows are spread over (day, bucket) groups by a hash of the key, numbered
    inside each group, and each group gets an offset: the rows of newer days plus
    those of its day's earlier buckets. No group holds a whole day, so a large day
    never lands in one task; only the list of days is summed in a single one. The
    numbering is deterministic for a given input, so a recomputed task gives
    the same ids. ``start`` may be an int or a one-row DataFrame column value.
    """
    keys = key_cols or [c for c in df.columns if c != day_col]
    n_buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(n_buckets)))
    group = Window.partitionBy(day_col, "_bucket").orderBy(*keys)
    numbered = bucketed.withColumn("_rn", F.row_number().over(group) - 1)
    sizes = bucketed.groupBy(day_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    newer_days = before(Window.orderBy(F.col(day_col).desc_nulls_last()))
    days = sizes.groupBy(day_col).agg(F.sum("_n").alias("_n")).select(
        day_col, F.coalesce(F.sum("_n").over(newer_days), F.lit(0)).alias("_newer")
    )
    same_day = before(Window.partitionBy(day_col).orderBy("_bucket"))
    offsets = sizes.join(days, day_col).select(
        day_col, "_bucket", (F.col("_newer") + F.coalesce(F.sum("_n").over(same_day), F.lit(0))).alias("_offset")
    )
    start_col = F.lit(start) if isinstance(start, int) else start
    joined = numbered.join(offsets, [day_col, "_bucket"])
    return joined.withColumn("id", (start_col + F.col("_offset") + F.col("_rn")).cast("long")).drop(
        "_bucket", "_rn", "_offset"
    )


def with_numbers(parsed: DataFrame) -> DataFrame:
    """Add price and bedrooms as INT; text that is no number gives NULL."""
    return parsed.withColumns({"price": strict_int("price_text"), "bedrooms": strict_int("bedrooms_text")})


def cast_context(versions: DataFrame) -> DataFrame:
    """The seventeen context columns in order, price and bedrooms as INT."""
    return with_numbers(versions).select(*CONTEXT_COLUMNS)


def context_rows(raw: DataFrame) -> DataFrame:
    """The rows of context without ids: one lazy plan that writes nothing, for queries that only read."""
    return with_numbers(versions_from_raw(raw)).select(*CONTEXT_COLUMNS[1:])


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and continue from it.

    Used before numbering: the numbering joins the rows with their own group
    sizes, and planning that join over the full parsing expressions is far
    slower than over a stored table. The stored rows also cut the lineage, so
    a lost executor never recomputes the parse, and keep ids stable when a
    later task is retried.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def raw_to_context(raw: DataFrame, buckets: int | None = None) -> DataFrame:
    """The full context build: parse, drop unpriced and incomplete rows, keep one row per
    price version (earliest day, smallest feature text), stage it, number and cast."""
    versions = stage(versions_from_raw(raw).drop("seen"))
    return cast_context(assign_ids(versions, key_cols=VERSION_KEY, buckets=buckets))


def newest_first(context: DataFrame, *tie_cols: str) -> DataFrame:
    """Context rows by day, newest first (ties in the given columns' order)."""
    return context.orderBy(F.col("snapshot_date").desc(), *tie_cols)


def preview(context: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in a fixed order: newest day, then url, address and price."""
    return context.orderBy(
        F.col("snapshot_date").desc(),
        F.col("url").asc(),
        F.col("address").asc(),
        F.col("price").asc_nulls_last(),
    ).limit(n)


def price_changes(context: DataFrame) -> DataFrame:
    """Each price change per listing: every history row after a url's first, with the previous price.

    The window is per url, whose history is a handful of rows, never a hot key.
    """
    w = Window.partitionBy("url").orderBy("snapshot_date", "price")
    priced = context.where(F.col("price").isNotNull()).select("url", "snapshot_date", "price")
    return (
        priced.withColumn("previous_price", F.lag("price").over(w))
        .withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") > 1)
        .drop("_n")
    )
