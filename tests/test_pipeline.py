"""The context, trust and recommendation chain against a pandas brute force at sf0.01."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from lares.jobs import common, geocoding, parsing, serving
from lares.schemas import CONTEXT_COLUMNS, TRUST_COLUMNS

KEY = ["snapshot_date", "url", "address", "price"]


def _rows(df, cols):
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and v != v) else v for v in r))
    return Counter(out)


@pytest.fixture(scope="module")
def expected_context(sf01):
    return brute.context(sf01)


@pytest.fixture(scope="module")
def spark_context(spark, sf01):
    return common.context_plan(spark, sf01).toPandas()


def test_context_rows_match(expected_context, spark_context):
    cols = [c for c in CONTEXT_COLUMNS if c != "id"]
    exp = expected_context.copy()
    for c in ("price", "bedrooms"):
        exp[c] = exp[c].astype("object")
    got = spark_context.copy()
    got = got.astype({c: "object" for c in ("price", "bedrooms")})
    assert _rows(got, cols) == _rows(exp, cols)


def test_context_id_laws(spark_context):
    ids = spark_context["id"].tolist()
    assert sorted(ids) == list(range(len(ids)))
    by_day = spark_context.groupby("snapshot_date")["id"].agg(["min", "max"]).sort_index()
    # A later day has only smaller ids than an earlier day.
    assert (by_day["max"].shift(-1).dropna() < by_day["min"].iloc[:-1].values).all()


def test_trust_matches(spark, sf01, expected_context):
    exp = brute.trust(sf01, expected_context)
    got = geocoding.build_trust(spark, sf01).toPandas()
    assert sorted(got["id"]) == list(range(len(got)))
    assert _rows(got, KEY + ["lat", "lon"]) == _rows(exp, KEY + ["lat", "lon"])
    assert list(got.columns) == TRUST_COLUMNS


def test_recommend_matches_brute_force(spark, sf01, expected_context):
    exp = brute.trust(sf01, expected_context).dropna()
    p = common.FLAGSHIP
    keep = (
        (exp["furnished"] == "Não")
        & (exp["price"] <= p.max_price)
        & (exp["area_m2"] <= p.max_area_m2)
        & (exp["bedrooms"] <= p.max_bedrooms)
        & (exp["suites"] <= p.max_suites)
        & (exp["parking"] <= p.max_parking)
        & (exp["bathrooms"] <= p.max_bathrooms)
        & (exp["balconies"] <= p.max_balconies)
        & (exp["metro_m"] <= p.max_metro_m)
    )
    got = serving.recommend_listings(spark, sf01).toPandas()
    assert len(got) > 0
    assert _rows(got, KEY) == _rows(exp[keep], KEY)


def test_profiles_match_brute_force(spark, sf01, expected_context):
    serving_rows = brute.trust(sf01, expected_context).dropna()
    profiles = spark.read.parquet(f"{sf01}/buyer_profiles.parquet").toPandas()
    expected = Counter()
    for p in profiles.itertuples():
        label = "Sim" if p.furnished else "Não"
        for r in serving_rows.itertuples():
            if p.neighbourhood not in (None, "") and r.neighbourhood != p.neighbourhood:
                continue
            ceilings = [
                (r.price, p.max_price), (r.area_m2, p.max_area_m2), (r.bedrooms, p.max_bedrooms),
                (r.suites, p.max_suites), (r.parking, p.max_parking), (r.bathrooms, p.max_bathrooms),
                (r.balconies, p.max_balconies), (r.metro_m, p.max_metro_m),
            ]
            if r.furnished == label and all(c == c and c is not None and v <= c for v, c in ceilings):
                expected[(p.profile_id, r.url, r.snapshot_date, r.price)] += 1
    got = serving.recommend_for_profiles(spark, sf01).collect()
    assert Counter((r.profile_id, r.url, r.snapshot_date, r.price) for r in got) == expected


def test_increment_scopes(spark, sf01):
    batch_a = geocoding.trust_increment_new_addresses(spark, sf01).toPandas()
    batch_r = geocoding.trust_increment_new_rows(spark, sf01).toPandas()
    assert len(batch_a) > 0
    # The wider scope contains every row of the narrower one.
    assert not (_rows(batch_a, KEY) - _rows(batch_r, KEY))
    first = common.trust_plan(spark, sf01, common.FIRST_RUN_CUTOFF).select("id").toPandas()
    assert batch_a["id"].min() > first["id"].max() if len(first) else True


def test_replay_equals_first_day_rule(spark, sf01, expected_context):
    got = geocoding.replay_daily_runs(spark, sf01).toPandas()
    t = brute.trust(sf01, expected_context)
    first = expected_context.groupby("address")["snapshot_date"].min().rename("first")
    exp = t.join(first, on="address")
    exp = exp[exp["snapshot_date"] == exp["first"]]
    assert _rows(got, KEY + ["lat", "lon"]) == _rows(exp, KEY + ["lat", "lon"])


def test_dedupe_counts(spark, sf01):
    got = parsing.dedupe_price_versions(spark, sf01)
    assert got.agg(F.sum("seen")).first()[0] == parsing.drop_incomplete(spark, sf01).count()
    assert got.where(F.col("snapshot_date") < F.lit(dt.date(2023, 3, 1))).count() == 0
