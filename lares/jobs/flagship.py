"""The flagship question, "which listings fit this buyer?", as one lazy plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lares.jobs.common import FLAGSHIP, serving_plan
from lares.operators import recommend


def flagship_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines to context to trust to the serving view, filtered by the flagship profile.

    Nothing is written: parsing, de-duplication, geocoding and the
    profile filter are one plan that Catalyst optimizes end to end.
    """
    return recommend.recommend(serving_plan(spark, tables_dir), FLAGSHIP)
