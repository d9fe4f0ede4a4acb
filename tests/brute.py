"""A pandas restatement of the landing -> context -> trust chain, for brute-force checks."""

import os

import pandas as pd

import rules

FEATURES = {
    "floor_label": rules.floor,
    "area_m2": rules.area,
    "price_per_m2": rules.price_per_m2,
    "bedrooms_text": rules.bedrooms_text,
    "suites": rules.suites,
    "parking": rules.parking,
    "bathrooms": rules.bathrooms,
    "balconies": rules.balconies,
    "furnished": rules.furnished,
    "concierge": rules.concierge,
    "metro_m": rules.metro,
}


def complete(folder):
    """Complete rows of all days, price and bedrooms as numbers."""
    df = pd.read_parquet(os.path.join(folder, "landing_rows.parquet"))
    df = df[df["url"].isna() | (df["url"] != "Link_Apto")].copy()
    df["snapshot_date"] = df["snapshot_date"].map(rules.snapshot_day)
    df = df[df["price_raw"].notna()].copy()
    df["price_text"] = df["price_raw"].map(rules.price_text)
    df["address"] = df["address_raw"].map(rules.address)
    df["neighbourhood"] = df["neighbourhood_raw"].map(rules.neighbourhood)
    for name, fn in FEATURES.items():
        df[name] = df["features_raw"].map(fn)
    cols = ["snapshot_date", "url", "address", "neighbourhood", "price_text", *FEATURES]
    df = df.dropna(subset=cols)
    df["price"] = df["price_text"].map(rules.strict_int)
    df["bedrooms"] = df["bedrooms_text"].map(rules.strict_int)
    return df


def context(folder):
    df = complete(folder)
    df = df.sort_values(["snapshot_date", "features_raw"]).drop_duplicates(["url", "address", "price_text"])
    return df[["snapshot_date", "url", "address", "neighbourhood", "price", *[c for c in FEATURES if c != "bedrooms_text"], "bedrooms"]]


def best_points(folder):
    g = pd.read_parquet(os.path.join(folder, "gazetteer.parquet"))
    g = g.sort_values(["query", "rank"]).drop_duplicates("query")
    return g[["query", "lat", "lon"]]


def trust(folder, ctx=None):
    ctx = context(folder) if ctx is None else ctx
    ctx = ctx.assign(query=ctx["address"].map(rules.geocode_query))
    return ctx.merge(best_points(folder), on="query", how="inner").drop(columns="query")
