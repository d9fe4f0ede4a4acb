"""The dashboard's queries: serving view, neighbourhood filter, slider bounds and profile matching.

A profile puts inclusive ceilings on eight numeric columns and asks for one
furnishing label; there is no scoring. Matching many stored profiles at once
is an equi-join on ranges of prices: all prices up to a ceiling are split into a
few ranges whose sizes are powers of two, and a listing carries the range of each
size that its price lies in. A price and a ceiling share exactly one range if the
price fits, and none if it doesn't. Listings and profiles also meet by furnishing
and, when the profile names one, the neighbourhood; the other ceilings are filters.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lares.functions.text import furnished_label
from lares.schemas import CEILINGS, SERVING_COLUMNS

METRO_SLIDER_MAX = 700

# Sizes of price ranges, as powers of two. Above the largest one, a ceiling takes as many ranges as it needs.
RANGE_BITS = (0, 4, 8, 12, 16, 20)


@dataclass(frozen=True)
class Profile:
    """A buyer's search: optional neighbourhood, inclusive ceilings and furnishing wish."""

    max_price: int
    max_area_m2: int
    max_bedrooms: int
    max_suites: int
    max_parking: int
    max_bathrooms: int
    max_balconies: int
    max_metro_m: int
    furnished: bool
    neighbourhood: str | None = None


def serving_view(trust: DataFrame) -> DataFrame:
    """Trust without id and without rows holding any NULL or NaN."""
    return trust.select(*SERVING_COLUMNS).na.drop(how="any")


def filter_neighbourhood(df: DataFrame, name: str | None) -> DataFrame:
    """Rows of one neighbourhood by exact name; an empty or missing name keeps all."""
    if not name:
        return df
    return df.where(F.col("neighbourhood") == F.lit(name))


def fits(profile: Profile) -> Column:
    """The profile's predicate over serving columns."""
    values = asdict(profile)
    cond = F.col("furnished") == furnished_label(F.lit(profile.furnished))
    for column, ceiling in CEILINGS:
        cond = cond & (F.col(column) <= F.lit(values[ceiling]))
    return cond


def recommend(serving: DataFrame, profile: Profile) -> DataFrame:
    """Serving rows that fit one profile, duplicates kept."""
    return filter_neighbourhood(serving, profile.neighbourhood).where(fits(profile))


def bounds(serving: DataFrame) -> DataFrame:
    """Slider bounds: min and max of the numeric columns, min metro distance, max metro fixed."""
    aggs = []
    for column, _ in CEILINGS:
        if column == "metro_m":
            aggs.append(F.min(column).alias("min_metro_m"))
            aggs.append(F.lit(METRO_SLIDER_MAX).alias("max_metro_m"))
        else:
            aggs += [F.min(column).alias(f"min_{column}"), F.max(column).alias(f"max_{column}")]
    return serving.agg(*aggs)


def _half(column: str) -> Column:
    """Half of a bound, rounded down."""
    return F.floor(F.col(column) / 2).cast("int")


def default_profile(bounds_row: DataFrame) -> DataFrame:
    """The profile the dashboard starts with, derived from the slider bounds."""
    return bounds_row.select(
        _half("max_price").alias("max_price"),
        _half("max_area_m2").alias("max_area_m2"),
        _half("max_bedrooms").alias("max_bedrooms"),
        _half("max_suites").alias("max_suites"),
        F.col("min_parking").cast("int").alias("max_parking"),
        F.lit(7).alias("max_bathrooms"),
        F.lit(2).alias("max_balconies"),
        F.lit(False).alias("furnished"),
        F.lit(300).alias("max_metro_m"),
    )


def _shifted(value: Column, bits: int) -> Column:
    return F.shiftright(F.greatest(value.cast("long"), F.lit(0)), bits)


def price_ranges(price: Column) -> Column:
    """The range of each size that a price lies in, as (bits, number); negative prices count as 0."""
    return F.array(*[F.struct(F.lit(bits).alias("bits"), _shifted(price, bits).alias("number")) for bits in RANGE_BITS])


def ceiling_ranges(ceiling: Column) -> Column:
    """Ranges that hold each price from 0 to a ceiling exactly once; NULL for a NULL ceiling.

    Each size fills the gap that the next larger one leaves below the ceiling, so
    there are at most 15 ranges of a size, and about 40 in all.
    """
    end = F.greatest(ceiling.cast("long"), F.lit(0)) + 1
    parts = []
    for bits, larger in zip(RANGE_BITS, (*RANGE_BITS[1:], None)):
        last = F.shiftright(end, bits)
        first = F.lit(0).cast("long") if larger is None else F.shiftleft(F.shiftright(end, larger), larger - bits)
        numbers = F.when(last > first, F.sequence(first, last - 1)).otherwise(F.array().cast("array<long>"))
        parts.append(F.transform(numbers, lambda number: F.struct(F.lit(bits).alias("bits"), number.alias("number"))))
    return F.when(ceiling.isNotNull(), F.concat(*parts))


def match_profiles(serving: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every (profile, listing) pair where the listing fits the profile.

    A NULL or empty profile neighbourhood means any; a NULL ceiling fits
    nothing; unknown neighbourhoods give no rows.
    """
    wanted = profiles.select(
        "profile_id",
        F.when(F.col("neighbourhood") != "", F.col("neighbourhood")).alias("p_neighbourhood"),
        furnished_label(F.col("furnished")).alias("p_furnished"),
        *[F.col(ceiling) for _, ceiling in CEILINGS],
        F.explode(ceiling_ranges(F.col("max_price"))).alias("p_range"),
    )
    offered = serving.select(*SERVING_COLUMNS, F.explode(price_ranges(F.col("price"))).alias("range"))

    fitting = (F.col("furnished") == F.col("p_furnished")) & (F.col("range") == F.col("p_range"))
    for column, ceiling in CEILINGS:
        fitting = fitting & (F.col(column) <= F.col(ceiling))
    same_place = F.col("neighbourhood") == F.col("p_neighbourhood")
    by_name = offered.join(wanted.where("p_neighbourhood is not null"), fitting & same_place)
    by_any = offered.join(wanted.where("p_neighbourhood is null"), fitting)
    out = ["profile_id", *SERVING_COLUMNS]
    return by_name.select(*out).unionByName(by_any.select(*out))


def first_fits(versions: DataFrame, profiles: DataFrame) -> DataFrame:
    """For each profile and url, the first day with a fitting version and its lowest price that day.

    All versions of a url travel together, so a pair is settled where it meets and
    pairs are never sorted or grouped. A url whose price changed can meet a profile
    in several price ranges; the one that holds the price found counts.
    ``profiles`` has one row per profile_id. Adds ``first_seen``, the url's first day.
    """
    ceilings = [column for column, _ in CEILINGS if column != "price"]
    histories = versions.groupBy("url").agg(
        F.collect_set(F.struct("snapshot_date", "price", *ceilings, "neighbourhood", "furnished")).alias("versions"),
        F.min("snapshot_date").alias("first_seen"),
        *[F.min(column).alias(f"least_{column}") for column, _ in CEILINGS],
    )

    def keys(version: Column) -> Column:
        """Where a version meets profiles: those of its neighbourhood and those of any, which is empty."""
        places = F.array(version["neighbourhood"], F.lit(""))
        return F.flatten(F.transform(places, lambda place: F.transform(
            price_ranges(version["price"]),
            lambda r: F.struct(place.alias("place"), version["furnished"].alias("label"), r.alias("range")),
        )))

    meeting = histories.select("*", F.explode(F.array_distinct(F.flatten(F.transform("versions", keys)))).alias("key"))
    wanted = profiles.select(
        "profile_id",
        "created_at",
        *[F.col(ceiling) for _, ceiling in CEILINGS],
        F.coalesce("neighbourhood", F.lit("")).alias("p_place"),
        furnished_label(F.col("furnished")).alias("p_label"),
        F.explode(ceiling_ranges(F.col("max_price"))).alias("p_range"),
    )

    def fitting(version: Column) -> Column:
        cond = (version["furnished"] == F.col("p_label")) & F.col("p_place").isin(F.lit(""), version["neighbourhood"])
        for column, ceiling in CEILINGS:
            cond = cond & (version[column] <= F.col(ceiling))
        return cond

    same = F.lit(True)
    for part in ("place", "label", "range"):
        same = same & (F.col(f"key.{part}") == F.col(f"p_{part}"))
    # Most pairs that don't fit exceed a ceiling in every version, which is cheap to see.
    for column, ceiling in CEILINGS:
        same = same & (F.col(f"least_{column}") <= F.col(ceiling))
    first = F.array_min(F.filter("versions", fitting))
    # A one-row generator keeps the search from being copied into the filter.
    found = meeting.join(wanted, same).select(
        "profile_id", "created_at", "url", "first_seen", "p_range", F.inline(F.array(first))
    )
    return found.where(F.array_contains(price_ranges(F.col("price")), F.col("p_range"))).select(
        "profile_id", "created_at", "url", "first_seen", "snapshot_date", "price"
    )
