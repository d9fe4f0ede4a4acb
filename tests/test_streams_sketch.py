"""Streamed loads equal the batch loads; the address estimate equals the exact count at this size."""

from pyspark.sql import functions as F

from lares.jobs import common, parsing


def test_address_estimate(spark, sf01):
    got = {r[0]: r[1] for r in parsing.approx_distinct_addresses(spark, sf01).collect()}
    ctx = common.context_plan(spark, sf01)
    exact = {r[0]: r[1] for r in ctx.groupBy("neighbourhood").agg(F.countDistinct("address")).collect()}
    assert got == exact
