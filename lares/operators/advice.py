"""Advice to buyers: the offers that come closest to a profile, even when none fits.

Profiles are a set of queries put to all offers. Both sides are cut into blocks of
bounded size; each task compares one block of profiles with one of offers and
returns only its best few per profile, which are then merged.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lares.functions.text import furnished_label
from lares.operators.tasks import ship_package
from lares.schemas import CEILINGS

PROFILES_A_BLOCK = 2_000
OFFERS_A_BLOCK = 100_000

# What a profile asks for, in the order in which missed wishes are listed.
WISHES = ["neighbourhood", *[column for column, _ in CEILINGS], "furnished"]


def plain_name(name: str | None) -> str:
    """A neighbourhood's name without case, accents and white space; '' for none."""
    letters = unicodedata.normalize("NFD", (name or "").casefold())
    return "".join(c for c in letters if not unicodedata.combining(c) and not c.isspace())


def _blocks(df: DataFrame, key: str, size: int) -> tuple[DataFrame, int]:
    """The rows with the number of a block of about ``size`` rows, and how many blocks there are."""
    count = max(1, ceil(df.count() / size))
    return df.withColumn(f"{key}_block", F.pmod(F.xxhash64(key), F.lit(count)).cast("int")), count


def _to_every_block(df: DataFrame, name: str, count: int) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))


def _closest(top: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    ceilings = [ceiling for _, ceiling in CEILINGS]

    def compare(profiles: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
        offers = offers.sort_values(["price", "url"], ignore_index=True)
        places = offers["neighbourhood"].map(plain_name).to_numpy(dtype=object)
        codes = {name: code for code, name in enumerate(sorted(set(places)))}
        place = np.array([codes[name] for name in places], dtype="int64")
        values = offers[[column for column, _ in CEILINGS]].to_numpy(dtype="float64").T
        furnished = offers["furnished"].to_numpy(dtype=object)
        limits = profiles[ceilings].to_numpy(dtype="float64")
        found = []
        for profile, name, label, limit in zip(
            profiles["profile_id"], profiles["neighbourhood"].map(plain_name), profiles["furnished"], limits
        ):
            elsewhere = (place != codes.get(name, -1)) if name else np.zeros(len(place), dtype=bool)
            # A missing limit is NaN here, which no value is within.
            missed = np.vstack([elsewhere, ~(values <= limit[:, None]), furnished != label])
            # Offers lie in order of price and url, so the position settles ties.
            order = missed.sum(axis=0) * len(place) + np.arange(len(place))
            best = np.argpartition(order, top - 1)[:top] if len(order) > top else np.arange(len(order))
            for k in best:
                names = [wish for wish, fails in zip(WISHES, missed[:, k]) if fails]
                found.append((profile, *offers.loc[k, ["url", "neighbourhood", "price"]], names))
        return pd.DataFrame(found, columns=["profile_id", "url", "neighbourhood", "price", "missed"])

    return compare


def closest_offers(offers: DataFrame, profiles: DataFrame, top: int = 5) -> DataFrame:
    """Each profile's ``top`` offers by fewest missed wishes, then lowest price, then url.

    ``missed`` names the wishes an offer fails; a missing ceiling is always missed, a
    missing or blank neighbourhood never. Neighbourhoods are compared without case,
    accents and white space. ``offers`` has one row per url and is read twice, so pass
    a stored table.
    """
    ship_package(offers.sparkSession)
    wanted, profile_blocks = _blocks(
        profiles.select("profile_id", "neighbourhood", furnished_label("furnished").alias("furnished"),
                        *[ceiling for _, ceiling in CEILINGS]),
        "profile_id", PROFILES_A_BLOCK,
    )
    offered, offer_blocks = _blocks(offers.select("url", *WISHES), "url", OFFERS_A_BLOCK)
    blocks = ["profile_id_block", "url_block"]
    best = (
        _to_every_block(wanted, "url_block", offer_blocks)
        .groupBy(*blocks)
        .cogroup(_to_every_block(offered, "profile_id_block", profile_blocks).groupBy(*blocks))
        .applyInPandas(_closest(top), "profile_id long, url string, neighbourhood string, price int, missed array<string>")
    )
    order = Window.partitionBy("profile_id").orderBy(F.size("missed"), "price", "url")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("profile_id", "rank", "url", "neighbourhood", "price", "missed")
