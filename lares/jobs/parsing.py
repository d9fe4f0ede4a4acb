"""Jobs over the landing lines: header removal, text parsers and the context build steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions import parsers, text
from lares.jobs.common import candidates, context_plan, context_rows, landing, landing_rows, raw_plan
from lares.operators import clean, geo
from lares.schemas import FEATURE_COLUMNS


def _distinct(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    return landing(spark, tables_dir).select(column).where(F.col(column).isNotNull()).distinct()


def _features(spark: SparkSession, tables_dir: str, **columns) -> DataFrame:
    base = _distinct(spark, tables_dir, "features_raw")
    return base.select("features_raw", *[c.alias(n) for n, c in columns.items()])


def drop_repeated_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines without the header lines restarted crawls left; NULL links kept."""
    return clean.drop_repeated_headers(landing_rows(spark, tables_dir))


def parse_snapshot_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct day text and the date it reads as (strict dd/MM/yyyy)."""
    days = landing(spark, tables_dir).select("snapshot_date").distinct()
    return days.select("snapshot_date", text.parse_snapshot_date("snapshot_date").alias("day"))


def parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct price text, cleaned and as whole reais."""
    x = F.col("price_raw")
    return _distinct(spark, tables_dir, "price_raw").select(
        "price_raw", parsers.price_text(x).alias("price_text"), parsers.parse_price(x).alias("price")
    )


def parse_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct address list text and the address cut from it."""
    return _distinct(spark, tables_dir, "address_raw").select(
        "address_raw", parsers.parse_address("address_raw").alias("address")
    )


def parse_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct compact neighbourhood token with its spaces restored."""
    names = _distinct(spark, tables_dir, "neighbourhood_raw").where(F.col("neighbourhood_raw") != "Bairro")
    return names.select("neighbourhood_raw", parsers.parse_neighbourhood("neighbourhood_raw").alias("neighbourhood"))


def parse_floor(spark, tables_dir):
    """Floor label of each distinct feature text."""
    return _features(spark, tables_dir, floor_label=parsers.parse_floor("features_raw"))


def parse_area(spark, tables_dir):
    """Area in m² of each distinct feature text."""
    return _features(spark, tables_dir, area_m2=parsers.parse_area("features_raw"))


def parse_price_per_m2(spark, tables_dir):
    """Advertised price per m² of each distinct feature text."""
    return _features(spark, tables_dir, price_per_m2=parsers.parse_price_per_m2("features_raw"))


def parse_bedrooms(spark, tables_dir):
    """Bedrooms, as text and as INT, of each distinct feature text."""
    return _features(
        spark,
        tables_dir,
        bedrooms_text=parsers.parse_bedrooms_text("features_raw"),
        bedrooms=parsers.parse_bedrooms("features_raw"),
    )


def parse_suites(spark, tables_dir):
    """En-suite bedrooms of each distinct feature text."""
    return _features(spark, tables_dir, suites=parsers.parse_suites("features_raw"))


def parse_parking(spark, tables_dir):
    """Parking spaces of each distinct feature text."""
    return _features(spark, tables_dir, parking=parsers.parse_parking("features_raw"))


def parse_bathrooms(spark, tables_dir):
    """Bathrooms of each distinct feature text."""
    return _features(spark, tables_dir, bathrooms=parsers.parse_bathrooms("features_raw"))


def parse_balconies(spark, tables_dir):
    """Balconies of each distinct feature text."""
    return _features(spark, tables_dir, balconies=parsers.parse_balconies("features_raw"))


def parse_furnished(spark, tables_dir):
    """Furnishing label of each distinct feature text."""
    return _features(spark, tables_dir, furnished=parsers.parse_furnished("features_raw"))


def parse_concierge(spark, tables_dir):
    """Concierge type of each distinct feature text."""
    return _features(spark, tables_dir, concierge=parsers.parse_concierge("features_raw"))


def parse_metro_distance(spark, tables_dir):
    """Metres to the metro of each distinct feature text."""
    return _features(spark, tables_dir, metro_m=parsers.parse_metro_distance("features_raw"))


def enrich_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eleven attributes of each distinct feature text of non-header lines, in one pass."""
    texts = (
        clean.drop_repeated_headers(landing(spark, tables_dir))
        .select("features_raw")
        .where(F.col("features_raw").isNotNull())
        .distinct()
    )
    return clean.enrich(texts).select("features_raw", *FEATURE_COLUMNS)


def filter_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows that have a price, with the cleaned price text."""
    return clean.with_price_text(raw_plan(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows with no missing value, before any cast."""
    return clean.drop_incomplete(clean.parse_rows(raw_plan(spark, tables_dir))).select(*clean.PARSED_COLUMNS)


def dedupe_price_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (url, address, price_text) with its first day and how often it was seen."""
    versions = clean.versions_from_raw(raw_plan(spark, tables_dir))
    return versions.select(*clean.VERSION_KEY, "snapshot_date", "seen")


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.versions_from_raw(raw_plan(spark, tables_dir)).drop("seen")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price versions numbered so that newer days get smaller ids."""
    numbered = clean.assign_ids(clean.stage(_versions(spark, tables_dir)), key_cols=clean.VERSION_KEY)
    return numbered.select(*clean.VERSION_KEY, "snapshot_date", "id")


def cast_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context columns in order with price and bedrooms cast to INT."""
    return context_plan(spark, tables_dir)


def distinct_snapshot_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days loaded into raw."""
    return clean.distinct_days(raw_plan(spark, tables_dir))


def distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique context addresses: the whole geocoding work list of a first run."""
    return geo.distinct_addresses(context_rows(spark, tables_dir))


def geocode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each context address with the search text sent to the geocoder."""
    return geo.with_query(geo.distinct_addresses(context_rows(spark, tables_dir)))


def sort_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Context rows newest day first."""
    context = context_rows(spark, tables_dir).select("snapshot_date", "url", "address", "price")
    return clean.newest_first(context, "url", "address", "price")


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten context rows in a fixed order."""
    context = context_rows(spark, tables_dir).select("snapshot_date", "url", "address", "price")
    return clean.preview(context, 10)


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price change of every listing, with the price before it."""
    return clean.price_changes(context_rows(spark, tables_dir))


def approx_distinct_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct addresses per neighbourhood.

    A DataSketches HLL sketch per neighbourhood (lgConfigK 14, about 0.8%
    relative standard error), merged map-side like any partial aggregate. Small
    groups stay in the sketch's exact coupon mode, so counts in the tens are
    exact; the hot neighbourhood costs one sketch, not one task of addresses.
    """
    context = context_rows(spark, tables_dir)
    sketch = F.hll_sketch_agg("address", ADDRESS_SKETCH_LG_K)
    return context.groupBy("neighbourhood").agg(F.hll_sketch_estimate(sketch).cast("long").alias("addresses"))


# Sketch size for the distinct-address estimate: 2^14 buckets.
ADDRESS_SKETCH_LG_K = 14


def stage_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts at each cleaning and geocoding stage of one full build; texts are parsed once."""
    rows = landing(spark, tables_dir)
    raw = clean.landing_to_raw(rows)
    priced = clean.with_price_text(raw)
    complete = clean.stage(clean.complete_versions(raw))
    context = clean.dedupe_versions(complete, tie_columns=["features_raw"], weight="sightings")
    addresses = geo.distinct_addresses(context)
    resolved = geo.geocode(addresses, candidates(spark, tables_dir)).where(F.col("lat").isNotNull())
    trust = geo.attach(context, resolved)
    stages = [
        ("landing", rows),
        ("raw", raw),
        ("priced", priced),
        ("complete", complete),
        ("context", context),
        ("addresses", addresses),
        ("resolved", resolved),
        ("trust", trust),
    ]
    def rows_of(name, df):
        total = F.sum("sightings") if name == "complete" else F.count(F.lit(1))
        return df.agg(total.cast("long").alias("rows")).select(F.lit(name).alias("stage"), "rows")

    counts = [rows_of(name, df) for name, df in stages]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# DuckDB statements of the header filter and the strict day parse.
HEADER_FREE_LANDING_SQL = """
SELECT file_name, arrived_at, snapshot_date, url, address_raw, neighbourhood_raw, price_raw, features_raw
FROM landing_rows
WHERE url IS DISTINCT FROM 'Link_Apto'
"""

SNAPSHOT_DAY_SQL = """
SELECT snapshot_date,
       CASE WHEN regexp_full_match(snapshot_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
            THEN CAST(try_strptime(snapshot_date, '%d/%m/%Y') AS DATE) END AS day
FROM (SELECT DISTINCT snapshot_date FROM landing_rows)
"""

LOADED_DAYS_SQL = """
SELECT DISTINCT CAST(try_strptime(snapshot_date, '%d/%m/%Y') AS DATE) AS snapshot_date
FROM landing_rows
WHERE url IS DISTINCT FROM 'Link_Apto'
  AND regexp_full_match(snapshot_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND try_strptime(snapshot_date, '%d/%m/%Y') IS NOT NULL
"""
