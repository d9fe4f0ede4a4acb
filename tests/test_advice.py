"""Time on sale, closest offers and valuations against plain calculations, on ordinary and on odd tables."""

import re
import unicodedata
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
import rules
from lares.jobs import common, market
from lares.operators import advice
from lares.operators import market as operators
from lares.operators.valuation import value_new
from lares.schemas import CEILINGS

WISHES = ["neighbourhood", "price", "area_m2", "bedrooms", "suites", "parking", "bathrooms", "balconies", "metro_m", "furnished"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def _median_stay(stays):
    """stays: (days, gone) of each listing."""
    share = 1.0
    for t in sorted({d for d, gone in stays if gone}):
        share *= 1 - sum(gone and d == t for d, gone in stays) / sum(d >= t for d, _ in stays)
        if share <= 0.5 + 1e-9:
            return t
    return None


def test_time_on_market(spark, folder):
    raw = pd.read_parquet(f"{folder}/landing_rows.parquet")
    crawls = [d for d in raw[raw["url"] != "Link_Apto"]["snapshot_date"].map(rules.snapshot_day) if d is not None and d == d]
    stays = {}
    for _, rows in brute.complete(folder).groupby("url"):
        first, last = rows["snapshot_date"].min(), rows["snapshot_date"].max()
        if first - min(crawls) >= timedelta(days=7):
            name = rows[rows["snapshot_date"] == first]["neighbourhood"].min()
            stays.setdefault(name, []).append(((last - first).days + 1, max(crawls) - last > timedelta(days=7)))
    expected = {name: (len(s), sum(gone for _, gone in s), _median_stay(s)) for name, s in stays.items()}
    got = market.time_on_market(spark, folder).collect()
    assert len(got) == len(expected) > 0 and {r[0]: tuple(r[1:]) for r in got} == expected


def test_no_median_before_half_are_gone(spark):
    """Listings made up for the test: in A one of three is gone, in B both of two."""
    texts = {"A": "VilaUm", "B": "VilaDois"}
    stays = [("keeper", "A", 0, 60), ("a1", "A", 10, 20), ("a2", "A", 10, 60), ("a3", "A", 12, 60), ("b1", "B", 10, 14), ("b2", "B", 10, 19)]
    rows = [
        (date(2023, 3, 1) + timedelta(days=d), url, "['Rua Um', ' SP']", texts[place], "R$ 1", "['Mobiliado']")
        for url, place, first, last in stays for d in (first, last)
    ]
    raw = spark.createDataFrame(rows, "snapshot_date date, url string, address_raw string, neighbourhood_raw string, price_raw string, features_raw string")
    got = {r.neighbourhood: tuple(r[1:]) for r in operators.time_on_market(raw).collect()}
    assert got == {"Vila Um": (3, 1, None), "Vila Dois": (2, 2, 5)}


def _bare(name):
    return re.sub(r"\s", "", "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c) != "Mn"))


def _closest(offers, profiles):
    found = {}
    for p in profiles:
        ranked = []
        for o in offers:
            fits = {c: p[limit] is not None and o[c] <= p[limit] for c, limit in CEILINGS}
            wanted = _bare(p["neighbourhood"] or "")
            fits["neighbourhood"] = not wanted or wanted == _bare(o["neighbourhood"])
            fits["furnished"] = o["furnished"] == ("Sim" if p["furnished"] else "Não")
            missed = [w for w in WISHES if not fits[w]]
            ranked.append((len(missed), o["price"], o["url"], o["neighbourhood"], missed))
        for rank, (_, price, url, name, missed) in enumerate(sorted(ranked)[:5], 1):
            found[p["profile_id"], rank] = (url, name, price, missed)
    return found


@pytest.mark.parametrize("block", [None, 7])
def test_closest_offers(spark, folder, monkeypatch, block):
    """The same result in one block and in many."""
    if block:
        monkeypatch.setattr(advice, "PROFILES_A_BLOCK", block)
        monkeypatch.setattr(advice, "OFFERS_A_BLOCK", 10 * block)
    offers = [r.asDict() for r in market.current_offers(spark, folder).collect()]
    profiles = [r.asDict() for r in common.table(spark, folder, "buyer_profiles").collect()]
    got = market.closest_offers_for_profiles(spark, folder).collect()
    assert len(got) == 5 * len(profiles)
    assert {(r.profile_id, r["rank"]): tuple(r[2:]) for r in got} == _closest(offers, profiles)


def test_closest_offers_compare_names_loosely(spark):
    """Offers and profiles made up for the test; one profile has a decomposed accent, one only white space."""
    columns = "url string, neighbourhood string, furnished string, " + ", ".join(f"{c} int" for c, _ in CEILINGS)
    offers = [(u, name, "Sim", *[1] * len(CEILINGS)) for u, name in [("b", "Altode Ipê"), ("a", "Altode Ipê"), ("c", "Vila Um")]]
    limits = "profile_id long, neighbourhood string, furnished boolean, " + ", ".join(f"{c} int" for _, c in CEILINGS)
    names = [" ALTO DE IPÊ", "  ", None, "Nowhere"]
    profiles = [(k, name, True, None, *[1] * (len(CEILINGS) - 1)) for k, name in enumerate(names)]
    made, asked = spark.createDataFrame(offers, columns), spark.createDataFrame(profiles, limits)
    got = {(r.profile_id, r["rank"]): (r.url, r.missed) for r in advice.closest_offers(made, asked).collect()}
    price, both = ["price"], ["neighbourhood", "price"]
    expected = {(0, 1): ("a", price), (0, 2): ("b", price), (0, 3): ("c", both)}
    for k, missed in ((1, price), (2, price), (3, both)):
        expected |= {(k, rank): (url, missed) for rank, url in enumerate("abc", 1)}
    assert got == expected
    assert advice.closest_offers(made.limit(0), asked).collect() == []
    assert advice.closest_offers(made, asked.limit(0)).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_valuations(spark, data_dir, name):
    seen = brute.complete(f"{data_dir}/{name}").dropna(subset=["price", "bedrooms"])
    seen = seen[(seen["price"] > 0) & (seen["area_m2"] > 0)]
    first = seen.groupby("url")["snapshot_date"].min()
    new = seen[seen["snapshot_date"] == seen["url"].map(first)]
    new = new[new["snapshot_date"] > common.FIRST_RUN_CUTOFF]
    expected = {url: (first[url], price) for url, price in new.groupby("url")["price"].min().items()}
    got = market.value_new_listings(spark, f"{data_dir}/{name}").toPandas()
    assert {r.url: (r.first_seen, r.price) for r in got.itertuples()} == expected and len(got) == len(expected)
    median = seen[seen["snapshot_date"] <= common.FIRST_RUN_CUTOFF]["price"].median()
    error = np.abs(np.log(got["estimate"] / got["price"])).mean()
    assert error <= np.abs(np.log(median / got["price"])).mean() / 2


def test_later_prices_change_no_valuation(spark, sf001):
    cutoff = common.FIRST_RUN_CUTOFF
    seen = operators.sightings(common.raw_plan(spark, sf001)).cache()
    later = F.col("snapshot_date") > F.lit(cutoff)
    dearer = seen.withColumns({c: F.when(later, F.hash("url", c) % 1000 + 1001).otherwise(F.col(c)) for c in ("price", "price_per_m2")})
    before, after = ({r.url: r.estimate for r in value_new(rows, cutoff).collect()} for rows in (seen, dearer))
    assert before and after == pytest.approx(before)
    untaught = value_new(seen.where(later), cutoff).collect()
    assert untaught and all(r.estimate is None for r in untaught)
