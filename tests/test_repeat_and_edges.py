"""Runs that are repeated, and inputs at the edge of what the rules allow."""

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from lares.functions import dom
from lares.functions.text import decode_geocode_reply, split_coordinates
from lares.jobs import common, geocoding, parsing, serving
from lares.operators import pages, recommend
from lares.plans import layers
from lares.session import scratch_path


def test_replay_can_be_repeated(spark, sf001):
    root = scratch_path(spark, "replay-test")
    args = common.raw_plan(spark, sf001), common.candidates(spark, sf001), f"{root}/trust", f"{root}/flat"
    once = layers.replay_days(spark, *args).count()
    assert once > 0
    assert layers.replay_days(spark, *args).count() == once


def test_reading_jobs_write_nothing(spark, sf001, monkeypatch):
    def refuse(*_):
        raise AssertionError("a job that only reads has written a table")

    monkeypatch.setattr(DataFrame, "write", property(refuse))
    for job in (
        serving.recommend_listings, serving.filter_bounds, serving.recommend_for_profiles, parsing.distinct_addresses,
        parsing.preview_rows, geocoding.geocode_addresses, geocoding.locate_in_outlines,
    ):
        assert job(spark, sf001).columns


def test_only_decimal_numbers_are_coordinates(spark):
    texts = [("-23.5,-46.6",), ("nan,inf",), ("1,x",), (None,)]
    found = spark.createDataFrame(texts, "c string").select(*split_coordinates("c")).collect()
    assert [tuple(r) for r in found] == [(-23.5, -46.6), (None, None), (1.0, None), (None, None)]


def test_page_count_ignores_all_white_space(spark):
    search = spark.createDataFrame([(1, "u", " 12 "), (2, "u", "x"), (3, "u", None)], "page_id long, url string, pager string")
    assert [r.page_count for r in pages.page_count(search).orderBy("page_id").collect()] == [12, None, None]


def test_large_homes_match_by_their_real_counts(spark):
    home = dict(
        snapshot_date=None, url="u", address="a", neighbourhood="n", price=1, area_m2=1, bedrooms=12, suites=10,
        parking=1, bathrooms=1, balconies=1, metro_m=1, furnished="Sim",
    )
    columns = [F.lit(home.get(c)).alias(c) for c in recommend.SERVING_COLUMNS]
    serving = spark.range(1).select(*columns)
    ceilings = [c for _, c in recommend.CEILINGS]
    rows = [(k, None, True, *[most if c in ("max_bedrooms", "max_suites") else 99 for c in ceilings]) for k, most in ((1, 12), (2, 11), (3, 9))]
    schema = "profile_id long, neighbourhood string, furnished boolean, " + ", ".join(f"{c} int" for c in ceilings)
    found = recommend.match_profiles(serving, spark.createDataFrame(rows, schema)).collect()
    assert [r.profile_id for r in found] == [1]


def test_reply_coordinates_keep_strings_and_write_numbers_by_value(spark):
    """Replies made up for the test."""
    hit = '[{{"lat": {}, "lon": "1"}}]'.format
    expected = {
        hit('"-23.50"'): "-23.50,1",
        hit("-23.50"): "-23.5,1",
        hit("23.0"): "23.0,1",
        hit("23"): "23,1",
        hit("2.35e1"): "23.5,1",
        hit("0.00025"): "0.00025,1",
        hit("0.00001"): "1e-05,1",
        hit("12345678.5"): "12345678.5,1",
        hit("1.5e16"): "1.5e+16,1",
        hit("true"): "-",
        hit("null"): "-",
        hit("[1]"): "-",
        hit("1") + " x": "-",
        hit("1") + ', "b": 1': "-",
        hit("1") + "] [": "-",
        "[]": "0,0",
        "[] x": "-",
        "": "-",
        '{"lat": 1}': "-",
    }
    replies = spark.createDataFrame([(r,) for r in expected], "reply string")
    assert dict(map(tuple, replies.select("reply", decode_geocode_reply("reply")).collect())) == expected


def test_a_bare_angle_bracket_does_not_split_text():
    cell = dom.parse("<p>72 < 80 m²<!-- note -->new</p>").children[0]
    assert [str(c) for c in cell.children] == ["72 < 80 m²", "new"]
