"""Dashboard jobs: serving view, filters, slider bounds and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.functions.text import furnished_label as label
from lares.jobs.common import (
    FLAGSHIP,
    NEIGHBOURHOOD_OF_INTEREST,
    serving_plan,
    table,
    trust_plan,
)
from lares.operators import recommend
from lares.schemas import CEILINGS

LISTING_COLUMNS = ["url", "address", "neighbourhood", "snapshot_date", "price", "lat", "lon"]


def serving_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trust as the dashboard sees it: no id, no incomplete rows."""
    return serving_plan(spark, tables_dir)


def filter_neighbourhood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows of one neighbourhood, matched by exact name."""
    rows = recommend.filter_neighbourhood(serving_plan(spark, tables_dir), NEIGHBOURHOOD_OF_INTEREST)
    return rows.select("url", "address", "neighbourhood", "snapshot_date", "price")


def recommend_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that fit the flagship profile."""
    return recommend.recommend(serving_plan(spark, tables_dir), FLAGSHIP)


def map_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map coordinates of the flagship recommendations, duplicates kept."""
    return recommend_listings(spark, tables_dir).select("lat", "lon")


def sort_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship recommendations in ascending trust id."""
    trust = trust_plan(spark, tables_dir)
    complete = trust.na.drop(how="any")
    return complete.where(recommend.fits(FLAGSHIP)).select("id", "url", "address", "price").orderBy("id")


def filter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slider bounds over the serving view."""
    return recommend.bounds(serving_plan(spark, tables_dir))


def default_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile the dashboard opens with."""
    return recommend.default_profile(filter_bounds(spark, tables_dir))


def default_profile_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings that fit the default profile.

    The one-row profile is joined to the serving view (a broadcast of a
    single aggregate row), so bounds and matches come from one plan.
    """
    serving = serving_plan(spark, tables_dir)
    profile = recommend.default_profile(recommend.bounds(serving))
    profile = profile.select(*[F.col(c).alias(f"p_{c}") for c in profile.columns])
    cond = F.col("furnished") == label(F.col("p_furnished"))
    for column, ceiling in CEILINGS:
        cond = cond & (F.col(column) <= F.col(f"p_{ceiling}"))
    return serving.join(F.broadcast(profile), cond).select(*LISTING_COLUMNS)


def recommend_for_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored buyer profile matched against the serving view at once."""
    pairs = recommend.match_profiles(serving_plan(spark, tables_dir), table(spark, tables_dir, "buyer_profiles"))
    return pairs.select("profile_id", *LISTING_COLUMNS)


def furnished_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile's furnishing wish as the stored label."""
    profiles = table(spark, tables_dir, "buyer_profiles")
    return profiles.select("profile_id", label(F.col("furnished")).alias("label"))


# DuckDB statement of furnished_label.
FURNISHED_LABEL_SQL = """
SELECT profile_id, CASE WHEN furnished THEN 'Sim' ELSE 'Não' END AS label
FROM buyer_profiles
"""
