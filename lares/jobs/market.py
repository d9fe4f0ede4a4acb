"""Market jobs: current offers, price drops, lifetimes, weekly figures, new matches, advice to buyers and sellers, and rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lares.jobs.common import FIRST_RUN_CUTOFF, candidates, landing_rows, located_rows, raw_plan, table
from lares.operators import advice, market, valuation
from lares.operators.clean import stage
from lares.session import scratch_path


def price_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day on which a listing became cheaper, for buyers watching a district."""
    return market.price_drops(market.sightings(raw_plan(spark, tables_dir)))


def listing_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day of each listing and its number of price versions."""
    return market.lifetimes(raw_plan(spark, tables_dir))


def current_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apartments still on sale, each once at its latest price."""
    return market.current_offers(raw_plan(spark, tables_dir), candidates(spark, tables_dir))


def neighbourhood_weekly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings on sale, new ones and median prices per neighbourhood and week."""
    return market.weekly_report(market.sightings(raw_plan(spark, tables_dir)))


def new_matches_for_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apartments that came to fit a buyer's profile after it was entered."""
    profiles = table(spark, tables_dir, "buyer_profiles")
    return market.new_matches(raw_plan(spark, tables_dir), candidates(spark, tables_dir), profiles)


def price_vs_nearby(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current offers' prices per m² against similar apartments within one kilometre."""
    return market.compare_nearby(stage(current_offers(spark, tables_dir), "offers"))


def geocode_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Located listings whose point lies in another neighbourhood than their address names."""
    columns = ["snapshot_date", "url", "address", "neighbourhood", "price", "lat", "lon"]
    located = stage(located_rows(spark, tables_dir).select(*columns), "located")
    found = market.misplaced(located, table(spark, tables_dir, "district_outlines"))
    return found.select(*columns, found["outline_id"].cast("int").alias("outline_id"), "outline_name")


def time_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long apartments stay on sale in each neighbourhood, counting those not yet gone fairly."""
    return market.time_on_market(raw_plan(spark, tables_dir))


def closest_offers_for_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five current offers that come closest to each buyer's profile, with the wishes that each one misses."""
    offers = stage(current_offers(spark, tables_dir), "offers")
    return advice.closest_offers(offers, table(spark, tables_dir, "buyer_profiles"))


def value_new_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prices to expect for listings that came after the cut-off, learned from those seen before."""
    return valuation.value_new(stage(market.sightings(raw_plan(spark, tables_dir)), "sightings"), FIRST_RUN_CUTOFF)


def rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing rows that never reach the price history, written to a table of their own with the reasons."""
    path = scratch_path(spark, "rejected")
    market.rejected(landing_rows(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)
