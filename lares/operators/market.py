"""Market views over daily sightings: offers, price drops, lifetimes, time on sale, weekly figures and rejected rows.

A sighting is a complete landing row on any day, not only the first at a price.
Listings are seen on most days with the same texts, so each distinct text tuple
is parsed once and then spread over its days.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lares.functions.parsers import parse_address, parse_furnished, parse_neighbourhood, price_text
from lares.functions.text import parse_snapshot_date
from lares.operators import clean, geo, recommend
from lares.schemas import CONTEXT_COLUMNS, SERVING_COLUMNS

# Days after its last sighting for which a listing still counts as on sale.
STILL_ON_SALE = 7

EARTH_RADIUS_M = 6371000.0


def sightings(raw: DataFrame) -> DataFrame:
    """Distinct complete rows of every day; a price or bedroom count that is no number is NULL."""
    dated = raw.where("snapshot_date is not null and price_raw is not null and url is not null")
    texts = dated.groupBy(*clean.SIGHTING_TEXTS).agg(
        F.min("snapshot_date").alias("snapshot_date"), F.collect_set("snapshot_date").alias("days")
    )
    complete = clean.with_numbers(clean.drop_incomplete(clean.parse_rows(texts, carry=("days",))))
    return complete.select(F.explode("days").alias("snapshot_date"), *CONTEXT_COLUMNS[2:])


def offered(rows: DataFrame) -> DataFrame:
    """Rows whose price and bedrooms are numbers."""
    return rows.where("price is not null and bedrooms is not null")


def price_drops(seen: DataFrame) -> DataFrame:
    """Days on which a listing's lowest price is below that of its previous day with a sighting.

    ``still_newest`` says that no later day has another price. Windows are per
    url, which has at most one row a day.
    """
    daily = (
        seen.where("price is not null")
        .groupBy("url", "snapshot_date")
        .agg(F.min(F.struct("price", "neighbourhood")).alias("low"))
        .select("url", "snapshot_date", "low.*")
    )
    past = Window.partitionBy("url").orderBy("snapshot_date")
    later = Window.partitionBy("url").orderBy(F.desc("snapshot_date")).rowsBetween(Window.unboundedPreceding, 0)
    lasting = F.min("price").over(later) == F.max("price").over(later)
    return (
        daily.select("*", F.lag("price").over(past).alias("previous_price"), lasting.alias("still_newest"))
        .where("price < previous_price")
        .select("neighbourhood", "snapshot_date", "url", "previous_price", "price", "still_newest")
    )


def lifetimes(raw: DataFrame) -> DataFrame:
    """First and last day of every url in raw, and how many price versions cleaning left of it."""
    seen = raw.where("url is not null").groupBy("url").agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen")
    )
    versions = clean.versions_from_raw(raw).groupBy("url").agg(F.count("*").alias("price_versions"))
    return seen.join(versions, "url", "left").withColumn("price_versions", F.coalesce("price_versions", F.lit(0)))


def current_offers(raw: DataFrame, candidates: DataFrame, days: int = STILL_ON_SALE) -> DataFrame:
    """Each listing seen in the last ``days`` days, as on its latest day, at its address's point.

    Of several sightings on that day the cheapest counts, then the one with the smallest other values.
    """
    last = raw.agg(F.max("snapshot_date")).scalar()
    recent = offered(sightings(raw.where(F.col("snapshot_date") >= F.date_sub(last, days))))
    rest = [c for c in recent.columns if c not in ("snapshot_date", "url", "price")]
    newest = recent.groupBy("url").agg(
        F.min(F.struct((-F.unix_date("snapshot_date")).alias("age"), "price", *rest, "snapshot_date")).alias("o")
    )
    return geo.attach_best(newest.select("url", "o.*"), candidates).select(*SERVING_COLUMNS)


def weekly_report(seen: DataFrame) -> DataFrame:
    """Listings, new listings, median price and median price per m² by neighbourhood and week.

    A listing counts once a week in a neighbourhood, by its latest day there, then
    its lowest price, then its largest area. Medians are exact; they are counted
    per distinct value and combined before the shuffle.
    """
    latest = F.min(F.struct(-F.unix_date("snapshot_date"), F.col("price"), (-F.col("area_m2")).alias("area")))
    weekly = (
        offered(seen)
        .withColumn("week", F.date_trunc("week", "snapshot_date").cast("date"))
        .groupBy("url", "neighbourhood", "week")
        .agg(latest.alias("s"))
        .select("neighbourhood", "week", "s.price", (-F.col("s.area")).alias("area"),
                (F.col("week") == F.min("week").over(Window.partitionBy("url"))).alias("new"))
    )
    unit_price = F.when(F.col("area") != 0, F.col("price") / F.col("area"))
    return weekly.groupBy("neighbourhood", "week").agg(
        F.count("*").alias("listings"),
        F.count_if("new").alias("new_listings"),
        F.median("price").alias("median_price"),
        F.median(unit_price).alias("median_unit_price"),
    )


def new_matches(raw: DataFrame, candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Listings that first fit a profile after the day it was entered.

    A text tuple fits first on its own first day, so later sightings of it are
    never matched. ``new_listing`` tells listings new on that day from those that
    were on sale before and only then came to fit.
    """
    versions = offered(clean.with_numbers(clean.complete_versions(raw)))
    located = geo.attach_best(versions, candidates).where("lat is not null and lon is not null")
    return recommend.first_fits(located, profiles).where(F.col("snapshot_date") > F.to_date("created_at")).select(
        "profile_id", "url", F.col("snapshot_date").alias("match_date"), "price",
        (F.col("first_seen") == F.col("snapshot_date")).alias("new_listing"),
    )


def _axes() -> dict[str, Column]:
    """Position in metres from the Earth's centre, so that cells have one size everywhere."""
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {name: EARTH_RADIUS_M * x for name, x in axes.items()}


def nearby_medians(prices: pa.Table, metres: float) -> pa.Table:
    """Number and median of the other prices within ``metres`` of each own price of a cell.

    ``prices`` has a row per point and price, with ``n`` offers, and holds all that
    lie near the cell; ``own`` marks those inside it. Each point is compared with
    them once, so memory grows with the cell's rows and not with its pairs.
    """
    column = {name: prices[name].to_numpy() for name in prices.column_names}
    order = np.argsort(column["unit_price"])
    values, n, own = (column[name][order] for name in ("unit_price", "n", "own"))
    at = np.stack([column[axis][order] for axis in "xyz"], axis=1)
    # The straight line between two points that are this far apart on the sphere.
    reach = 2 * EARTH_RADIUS_M * math.sin(metres / (2 * EARTH_RADIUS_M))
    others, medians = np.zeros(len(values), "int64"), np.zeros(len(values))
    for point in np.unique(at[own], axis=0):
        apart = ((at - point) ** 2).sum(axis=1)
        near, here = apart <= reach**2, own & (apart == 0)
        around, upto = values[near], np.cumsum(n[near])
        if not len(around):
            continue
        others[here] = count = upto[-1] - 1
        for place in ((count - 1) // 2, count // 2):
            value, following = around[np.searchsorted(upto, [place, place + 1], side="right").clip(0, len(around) - 1)]
            # Taking the offer's own price out moves the places from it on by one.
            medians[here] += np.where(values[here] > value, value, following) / 2
    kept = prices.select(["bedrooms", "lat", "lon", "unit_price"]).take(order)
    kept = kept.append_column("comparables", pa.array(others)).append_column("nearby_unit_price", pa.array(medians))
    return kept.filter(pa.array(others > 0))


def compare_nearby(offers: DataFrame, metres: float = 1000.0) -> DataFrame:
    """Each offer's price per m² against the median of those nearby with as many bedrooms.

    Offers at one point share their surroundings, so points are compared, not
    offers: a building with many offers meets each nearby price once. Every price
    is sent to the grid cells within reach, and each cell settles its own points,
    so pairs of offers are never stored, sorted or shuffled. ``offers`` has one row
    per url and is read twice, so pass a stored table.
    """
    priced = offers.where("area_m2 > 0").withColumn("unit_price", F.col("price") / F.col("area_m2"))
    place = ["bedrooms", "lat", "lon", "unit_price"]
    side = 2 * metres
    prices = priced.groupBy(*place).agg(F.count("*").alias("n")).withColumns(_axes())
    own = F.lit(True)
    for axis in "xyz":
        # A metre more than the radius keeps pairs at the very edge.
        first, last = [F.floor((F.col(axis) + way * (metres + 1)) / side) for way in (-1, 1)]
        prices = prices.select("*", F.explode(F.sequence(first, last)).alias(f"c{axis}"))
        own = own & (F.col(f"c{axis}") == F.floor(F.col(axis) / side))

    def settle(rows: pa.Table) -> pa.Table:
        return nearby_medians(rows, metres)

    cell = ["bedrooms", "cx", "cy", "cz"]
    whole = Window.partitionBy(*cell)
    medians = (
        prices.withColumn("own", own)
        .withColumns({"settles": F.max("own").over(whole), "offers": F.sum("n").over(whole)})
        .where("settles and offers > 1")
        .groupBy(*cell)
        .applyInArrow(settle, "bedrooms int, lat double, lon double, unit_price double, comparables long, nearby_unit_price double")
    )
    return priced.join(medians, place).select(
        "url", "neighbourhood", "price", "unit_price", "comparables", "nearby_unit_price",
        F.try_divide("unit_price", "nearby_unit_price").alias("ratio"),
    )


def misplaced(located: DataFrame, outlines: DataFrame) -> DataFrame:
    """Rows whose point lies in other neighbourhoods' outlines and not in that of their own name.

    Names are compared without spaces; composed and decomposed accents are equal.
    One row per row and outline around its point. ``located`` is read twice.
    """
    name = lambda c: F.collate(F.replace(F.col(c), F.lit(" "), F.lit("")), "UNICODE")
    place = ["neighbourhood", "lat", "lon"]
    hits = geo.locate(located.select(*place).distinct(), outlines.where("outline_id <> 0"))
    found = hits.groupBy(*place).agg(
        F.collect_set(F.struct("outline_id", F.col("name").alias("outline_name"))).alias("around"),
        F.max(name("neighbourhood") == name("name")).alias("own"),
    )
    wrong = found.where("not own").select(*place, F.inline("around"))
    return located.join(wrong, place)


def missing_fields(day: Column) -> Column:
    """Names of the fields for which cleaning drops a landing row whose day is ``day``."""
    fields = {
        "snapshot_date": day,
        "url": F.col("url"),
        "address": parse_address("address_raw"),
        "neighbourhood": parse_neighbourhood("neighbourhood_raw"),
        "price": price_text("price_raw"),
        "furnished": parse_furnished("features_raw"),
    }
    return F.array_compact(F.array(*[F.when(x.isNull(), F.lit(name)) for name, x in fields.items()]))


def rejected(landing_rows: DataFrame) -> DataFrame:
    """Landing rows that cleaning drops, with ``reasons``: 'header', or the fields that are missing."""
    header = F.col("url").eqNullSafe(F.lit(clean.HEADER_URL))
    reasons = F.when(header, F.array(F.lit("header"))).otherwise(missing_fields(parse_snapshot_date("snapshot_date")))
    return landing_rows.withColumn("reasons", reasons).where(F.size("reasons") > 0)


def time_on_market(raw: DataFrame, days: int = STILL_ON_SALE) -> DataFrame:
    """Listings, how many are gone, and the median days on sale, by the neighbourhood first named.

    The median is the Kaplan-Meier one: a listing still on sale counts as lasting at
    least as long as it has been seen, not as gone. Listings seen within ``days``
    of the first crawl are left out, as nobody knows when they came. The windows
    run over one row per neighbourhood and number of days.
    """
    crawls = raw.agg(F.min("snapshot_date").alias("first_crawl"), F.max("snapshot_date").alias("last_crawl"))
    first_crawl, last_crawl = (crawls.select(name).scalar() for name in crawls.columns)
    seen = sightings(raw).groupBy("url").agg(
        F.min(F.struct("snapshot_date", "neighbourhood")).alias("first"), F.max("snapshot_date").alias("last")
    )
    lasted = seen.where(F.date_diff("first.snapshot_date", first_crawl) >= days).select(
        "first.neighbourhood",
        (F.date_diff("last", "first.snapshot_date") + 1).alias("days"),
        (F.date_diff(last_crawl, "last") > days).alias("gone"),
    )
    ends = lasted.groupBy("neighbourhood", "days").agg(F.count("*").alias("listings"), F.count_if("gone").alias("gone"))
    place = Window.partitionBy("neighbourhood")
    staying = ends.withColumn("at_risk", F.sum("listings").over(place.orderBy(F.desc("days"))))
    remaining = F.product(1 - F.col("gone") / F.col("at_risk")).over(place.orderBy("days"))
    return staying.withColumn("remaining", remaining).groupBy("neighbourhood").agg(
        F.sum("listings").alias("listings"),
        F.sum("gone").alias("gone"),
        F.min(F.when(F.col("remaining") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
    )
