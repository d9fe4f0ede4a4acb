"""Profile matching and slider bounds against plain calculations on invented listings."""

import random

import pytest
from pyspark.sql import functions as F

from lares.operators import recommend
from lares.schemas import CEILINGS, SERVING_COLUMNS

EDGES = [0, 1, 15, 16, 17, 255, 256, 850_000, 850_001, 2**20 - 1, 2**20, 2**24 + 3, 2**31 - 1]


def test_a_price_shares_one_range_with_each_ceiling_it_fits(spark):
    rng = random.Random(4)
    values = EDGES + [rng.randrange(3_000_000) for _ in range(60)] + [-5]
    frame = spark.createDataFrame([(v,) for v in values], "v int")
    prices = frame.select("v", F.explode(recommend.price_ranges(F.col("v"))).alias("range"))
    ceilings = frame.select(F.col("v").alias("top"), F.explode(recommend.ceiling_ranges(F.col("v"))).alias("range"))
    met = prices.join(ceilings, "range").select("v", "top").collect()
    assert sorted(map(tuple, met)) == sorted((v, top) for v in values for top in values if max(v, 0) <= max(top, 0))
    # No more ranges than digits to the base of 16 can ask for, up to 32 million.
    usual = ceilings.where("top < 32000000").groupBy("top").count().agg(F.max("count")).first()[0]
    assert usual <= 15 * 5 + 32


def listing(rng, k):
    own = {c: rng.randint(0, 12) for c, _ in CEILINGS}
    own |= {"price": rng.choice([*EDGES, rng.randrange(2_000_000)]), "furnished": rng.choice(["Sim", "Não"])}
    own |= {"url": f"u{k}", "neighbourhood": rng.choice(["Vila Aurora", "Centro"])}
    return own


@pytest.fixture(scope="module")
def listings(spark):
    """Listings made up for the test, one of them twice."""
    rng = random.Random(5)
    rows = [listing(rng, k) for k in range(150)]
    rows.append(rows[0])
    kept = ["url", "neighbourhood", "furnished", *[c for c, _ in CEILINGS]]
    schema = "url string, neighbourhood string, furnished string, " + ", ".join(f"{c} int" for c, _ in CEILINGS)
    frame = spark.createDataFrame([tuple(r[c] for c in kept) for r in rows], schema)
    return rows, frame.select(*[F.col(c) if c in kept else F.lit("").alias(c) for c in SERVING_COLUMNS])


def test_profiles_match_as_a_comparison_of_all_pairs(spark, listings):
    rows, serving = listings
    rng = random.Random(6)
    names = ["neighbourhood", "furnished", *[ceiling for _, ceiling in CEILINGS]]
    profiles = []
    for k in range(60):
        ceilings = [rng.choice([*EDGES, 900_000]) if c == "price" else rng.choice([5, 9, 12, 12, None]) for c, _ in CEILINGS]
        place = rng.choice([None, "", "Centro", "Vila Aurora", "vila aurora", "Nowhere"])
        profiles.append((k, place, rng.random() < 0.5, *ceilings))
    schema = "profile_id long, neighbourhood string, furnished boolean, " + ", ".join(f"{c} int" for _, c in CEILINGS)
    found = recommend.match_profiles(serving, spark.createDataFrame(profiles, schema)).select("profile_id", "url").collect()

    def fits(own, wish):
        if wish["neighbourhood"] and wish["neighbourhood"] != own["neighbourhood"]:
            return False
        if own["furnished"] != ("Sim" if wish["furnished"] else "Não"):
            return False
        return all(wish[ceiling] is not None and own[c] <= wish[ceiling] for c, ceiling in CEILINGS)

    wanted = [(k, own["url"]) for k, *rest in profiles for own in rows if fits(own, dict(zip(names, rest)))]
    assert wanted and sorted(map(tuple, found)) == sorted(wanted)


def test_bounds_are_the_least_and_greatest_values(listings):
    rows, serving = listings
    found = recommend.bounds(serving).first()
    for column, _ in CEILINGS:
        assert found[f"min_{column}"] == min(r[column] for r in rows)
        greatest = recommend.METRO_SLIDER_MAX if column == "metro_m" else max(r[column] for r in rows)
        assert found[f"max_{column}"] == greatest
    profile = recommend.default_profile(recommend.bounds(serving)).first()
    assert profile.max_price == max(r["price"] for r in rows) // 2
    assert (profile.max_parking, profile.max_bathrooms, profile.furnished) == (min(r["parking"] for r in rows), 7, False)
