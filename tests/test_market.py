"""Market jobs against plain pandas calculations, on ordinary and on odd tables."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
import rules
from lares.jobs import common, geocoding, market, parsing
from lares.operators import clean, geo
from lares.operators import market as operators
from lares.plans import layers
from lares.schemas import CEILINGS, LANDING_COLUMNS
from lares.session import scratch_path

OFFER = ["address", "neighbourhood", "floor_label", "area_m2", "price_per_m2", "bedrooms", "suites", "parking",
         "bathrooms", "balconies", "furnished", "concierge", "metro_m"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def complete(folder):
    return brute.complete(folder)


@pytest.fixture(scope="module")
def seen(complete):
    """Sightings whose price and bedrooms are numbers."""
    return complete.dropna(subset=["price", "bedrooms"])


@pytest.fixture(scope="module")
def points(folder):
    return {r.query: (r.lat, r.lon) for r in brute.best_points(folder).itertuples(index=False)}


@pytest.fixture(scope="module")
def offers(folder, seen, points):
    raw = pd.read_parquet(f"{folder}/landing_rows.parquet")
    last = max(d for d in raw[raw["url"] != "Link_Apto"]["snapshot_date"].map(rules.snapshot_day) if d is not None and d == d)
    found = {}
    for url, rows in seen.groupby("url"):
        day = rows["snapshot_date"].max()
        today = rows[rows["snapshot_date"] == day]
        best = min(zip(today["price"], *[today[c] for c in OFFER]))
        point = points.get(rules.geocode_query(best[1]))
        if last - day <= timedelta(days=7) and point:
            found[url] = (day, *best, *point)
    return found


def most_shuffled(frame):
    """Rows of the largest shuffle of a collected frame."""
    found, open_nodes = [0], [frame._jdf.queryExecution().executedPlan()]
    while open_nodes:
        node = open_nodes.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            open_nodes.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            open_nodes.append(node.plan())
        elif kind == "ShuffleExchangeExec":
            found.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        open_nodes += [children.apply(k) for k in range(children.size())]
    return max(found)


def test_price_drops(spark, folder, complete):
    expected = set()
    for url, rows in complete.dropna(subset=["price"]).groupby("url"):
        days = sorted(rows.groupby("snapshot_date")["price"].min().items())
        for k in range(1, len(days)):
            (day, price), before = days[k], days[k - 1][1]
            if price < before:
                name = rows[(rows["snapshot_date"] == day) & (rows["price"] == price)]["neighbourhood"].min()
                expected.add((name, day, url, before, price, all(p == price for _, p in days[k:])))
    got = market.price_drop_alerts(spark, folder).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_lifetimes(spark, folder):
    raw = pd.read_parquet(f"{folder}/landing_rows.parquet")
    raw = raw[raw["url"].notna() & (raw["url"] != "Link_Apto")]
    versions = Counter(brute.context(folder)["url"])
    expected = {}
    for url, texts in raw.groupby("url")["snapshot_date"]:
        days = [d for d in texts.map(rules.snapshot_day) if d is not None and d == d]
        expected[url] = (min(days, default=None), max(days, default=None), versions[url])
    got = market.listing_lifetime(spark, folder).collect()
    assert len(got) == len(expected) and {r[0]: tuple(r[1:]) for r in got} == expected


def test_current_offers(spark, folder, offers):
    got = market.current_offers(spark, folder).collect()
    assert len(got) == len(offers) > 0
    assert {r.url: (r.snapshot_date, r.price, *[r[c] for c in OFFER], r.lat, r.lon) for r in got} == offers


def test_weekly_report(spark, folder, seen):
    rows = seen.assign(week=[d - timedelta(days=d.weekday()) for d in seen["snapshot_date"]])
    first = rows.groupby("url")["week"].min()
    expected = {}
    for key, group in rows.groupby(["neighbourhood", "week"]):
        group = group.sort_values(["snapshot_date", "price", "area_m2"], ascending=[False, True, False]).drop_duplicates("url")
        sized = group[group["area_m2"] != 0]
        unit = (sized["price"] / sized["area_m2"]).median() if len(sized) else None
        new = sum(first[u] == key[1] for u in group["url"])
        expected[key] = (len(group), new, float(group["price"].median()), unit)
    got = {(r[0], r[1]): tuple(r[2:]) for r in market.neighbourhood_weekly_report(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        assert got[key] == pytest.approx(values)


def test_new_matches(spark, folder, seen, points):
    rows = seen[[rules.geocode_query(a) in points for a in seen["address"]]]
    first_seen = rows.groupby("url")["snapshot_date"].min()
    profiles = pd.read_parquet(f"{folder}/buyer_profiles.parquet")
    expected = set()
    for p in profiles.itertuples():
        fit = rows[rows["furnished"] == ("Sim" if p.furnished else "Não")]
        if p.neighbourhood:
            fit = fit[fit["neighbourhood"] == p.neighbourhood]
        for c in ("price", "area_m2", "bedrooms", "suites", "parking", "bathrooms", "balconies", "metro_m"):
            fit = fit[fit[c] <= getattr(p, f"max_{c}")] if pd.notna(getattr(p, f"max_{c}")) else fit[:0]
        for url, found in fit.groupby("url"):
            day = found["snapshot_date"].min()
            if day > p.created_at.date():
                price = found[found["snapshot_date"] == day]["price"].min()
                expected.add((p.profile_id, url, day, price, first_seen[url] == day))
    assert {tuple(r) for r in market.new_matches_for_profiles(spark, folder).collect()} == expected


def test_new_matches_do_not_shuffle_pairs(spark):
    """Made-up listings that all fit every made-up buyer, each at two prices."""
    features = "['72 m²', '2 quartos', '1 vaga', '2 Banheiros', 'Mobiliado']"
    place = "['Rua Azul', ' Centro', ' São Paulo/SP']"
    lines = [(f"{day}/05/2023", f"u{k}", place, "Centro", f"R$ {price + k}", features)
             for k in range(60) for day, price in (("02", 900000), ("03", 500000))]
    raw = clean.landing_to_raw(spark.createDataFrame(lines, ", ".join(f"{c} string" for c in LANDING_COLUMNS)))
    query = rules.geocode_query(clean.complete_versions(raw).first()["address"])
    point = spark.createDataFrame([(query, -23.5, -46.6)], "query string, lat double, lon double")
    ceilings = [c for _, c in CEILINGS]
    buyers = spark.createDataFrame(
        [(k, None, True, datetime(2023, 5, 1), 1000000, *[2**31 - 1] * 7) for k in range(50)],
        "profile_id long, neighbourhood string, furnished boolean, created_at timestamp, " + ", ".join(f"{c} int" for c in ceilings),
    )
    found = operators.new_matches(raw, point, buyers)
    got = {tuple(r) for r in found.collect()}
    assert got == {(p, f"u{k}", date(2023, 5, 2), 900000 + k, True) for p in range(50) for k in range(60)}
    assert most_shuffled(found) < 50 * 60


def _metres(a, b):
    (lat, lon), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371000 * math.asin(math.sqrt(h))


def _nearby(rows):
    """rows: url, price, area, bedrooms, point."""
    found = {}
    for url, price, area, bedrooms, point in rows:
        others = [p / a for u, p, a, b, q in rows if u != url and b == bedrooms and _metres(point, q) <= 1000]
        if others:
            found[url] = (price / area, len(others), float(pd.Series(others).median()))
    return found


def test_prices_nearby(spark, folder, offers):
    at = {c: k + 2 for k, c in enumerate(OFFER)}
    rows = [(u, o[1], o[at["area_m2"]], o[at["bedrooms"]], o[-2:]) for u, o in offers.items() if o[at["area_m2"]] > 0]
    expected = _nearby(rows)
    got = {r.url: (r.unit_price, r.comparables, r.nearby_unit_price) for r in market.price_vs_nearby(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for url in expected:
        assert got[url] == pytest.approx(expected[url])


def test_prices_nearby_with_many_offers_at_one_point(spark):
    from lares.operators.market import compare_nearby

    rows = [(f"u{k}", 100 * (k * 7 % 11), 10, k % 2, -23.5 + k % 5 * 0.004, -46.6 - k % 3 * 0.004) for k in range(60)]
    offers = spark.createDataFrame(rows, "url string, price int, area_m2 int, bedrooms int, lat double, lon double")
    got = compare_nearby(offers.selectExpr("*", "'n' as neighbourhood")).collect()
    expected = _nearby([(u, p, a, b, (lat, lon)) for u, p, a, b, lat, lon in rows])
    assert {r.url: (r.unit_price, r.comparables, r.nearby_unit_price) for r in got} == expected


def test_prices_nearby_do_not_shuffle_pairs_of_offers(spark):
    rows = [(f"u{k}", "n", 1000 + k, 10, 2, -23.5 + k % 20 * 1e-5, -46.6 + k // 20 * 1e-5) for k in range(400)]
    schema = "url string, neighbourhood string, price int, area_m2 int, bedrooms int, lat double, lon double"
    found = operators.compare_nearby(spark.createDataFrame(rows, schema))
    assert {r.comparables for r in found.collect()} == {399}
    assert most_shuffled(found) <= 8 * 400


def test_misplaced_rows_name_another_neighbourhood(spark):
    """Two squares made up for the test; the second name has a composed accent, its listing a decomposed one."""
    from lares.operators.market import misplaced

    ring = lambda k, name, x: [(k, name, s, x + dx, dy) for s, (dx, dy) in enumerate([(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)])]
    outlines = spark.createDataFrame(
        ring(0, "City", 0.0) + ring(1, "Vila Um", 0.0) + ring(2, "São Dois", 2.0),
        "outline_id int, name string, seq int, lon double, lat double",
    )
    rows = [("a", "VilaUm", 0.5, 0.5), ("b", "VilaUm", 0.5, 2.5), ("b", "VilaUm", 0.5, 2.5), ("c", "SãoDois", 0.5, 2.5),
            ("d", "vilaum", 0.5, 0.5), ("e", "VilaUm", 5.0, 5.0)]
    located = spark.createDataFrame(rows, "url string, neighbourhood string, lat double, lon double")
    got = Counter((r.url, r.outline_id, r.outline_name) for r in misplaced(located, outlines).collect())
    assert got == {("b", 2, "São Dois"): 2, ("d", 1, "Vila Um"): 1}


def test_every_landing_row_is_kept_or_rejected(spark, folder):
    rejected = market.rejected_rows(spark, folder)
    total = spark.read.parquet(f"{folder}/landing_rows.parquet").count()
    assert rejected.count() + parsing.drop_incomplete(spark, folder).count() == total
    for r in rejected.where("url is null or url <> 'Link_Apto'").collect():
        values = {
            "snapshot_date": rules.snapshot_day(r.snapshot_date), "url": r.url,
            "address": rules.address(r.address_raw), "neighbourhood": r.neighbourhood_raw,
            "price": r.price_raw, "furnished": rules.furnished(r.features_raw),
        }
        assert r.reasons == [name for name, v in values.items() if v is None]


def test_a_second_replay_keeps_the_first_ones_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = Counter(map(tuple, geocoding.replay_on_existing_trust(spark, folder).collect()))
    arrived = common.landing_rows(spark, folder).where(F.col("arrived_at") < F.lit(geocoding.LATE_FILES_FROM))
    root = scratch_path(spark, "first-replay")
    raw = clean.landing_to_raw(arrived.select(*LANDING_COLUMNS))
    layers.replay_days(spark, raw, common.candidates(spark, folder), f"{root}/trust", f"{root}/flat")
    columns = ["snapshot_date", "url", "address", "price", "lat", "lon"]
    first = [tuple(r) for r in layers.read_trust(spark, f"{root}/trust").select(*columns).collect()]
    held = {r[2] for r in first}
    later = [tuple(r) for r in geocoding.replay_daily_runs(spark, folder).collect() if r.address not in held]
    assert first and later
    assert got == Counter(first + later)


def test_a_failing_service_only_fails_its_own_address(spark):
    def service(query):
        if query == "down":
            raise OSError("no answer")
        return {"none": "[]", "page": "<html>", "half": '[{"lat": "1"}]'}.get(query, '[{"lat": "-23.5", "lon": "-46.6"}]')

    addresses = spark.createDataFrame([(a,) for a in ("down", "none", "page", "half", "Rua A")], "address string")
    got = {r.address: (r.outcome, r.lat, r.lon) for r in geo.geocode_with_resolver(addresses, service).collect()}
    lost = ("failed", None, None)
    assert got == {"down": lost, "page": lost, "half": lost, "none": ("none", None, None), "Rua A": ("found", -23.5, -46.6)}
