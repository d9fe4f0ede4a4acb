"""Schemas of each layer and of the inputs the pipeline reads."""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, DT = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.DateType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Header line of the crawler's daily CSV files, in column order.
LANDING_HEADER = ["Refdate", "Link_Apto", "Endereco", "Bairro", "Valor", "Informacoes"]

# Our names for the six landing columns, in the same order.
LANDING_COLUMNS = [
    "snapshot_date",
    "url",
    "address_raw",
    "neighbourhood_raw",
    "price_raw",
    "features_raw",
]

# Landing as read from CSV: all text, header names replaced by ours.
LANDING = _struct(*[(c, S) for c in LANDING_COLUMNS])

# Raw: landing with the day typed as a date.
RAW = _struct(("snapshot_date", DT), *[(c, S) for c in LANDING_COLUMNS[1:]])

# The eleven attributes parsed from the feature text (bedrooms still as text).
FEATURE_COLUMNS = [
    "floor_label",
    "area_m2",
    "price_per_m2",
    "bedrooms_text",
    "suites",
    "parking",
    "bathrooms",
    "balconies",
    "furnished",
    "concierge",
    "metro_m",
]

CONTEXT = _struct(
    ("id", L),
    ("snapshot_date", DT),
    ("url", S),
    ("address", S),
    ("neighbourhood", S),
    ("price", I),
    ("floor_label", S),
    ("area_m2", I),
    ("price_per_m2", I),
    ("bedrooms", I),
    ("suites", I),
    ("parking", I),
    ("bathrooms", I),
    ("balconies", I),
    ("furnished", S),
    ("concierge", S),
    ("metro_m", I),
)
CONTEXT_COLUMNS = CONTEXT.fieldNames()

TRUST = T.StructType(CONTEXT.fields + [T.StructField("lat", D, True), T.StructField("lon", D, True)])
TRUST_COLUMNS = TRUST.fieldNames()

# The dashboard's view: trust without id.
SERVING_COLUMNS = TRUST_COLUMNS[1:]

# Numeric columns a buyer profile puts a ceiling on, with the profile field for each.
CEILINGS = [
    ("price", "max_price"),
    ("area_m2", "max_area_m2"),
    ("bedrooms", "max_bedrooms"),
    ("suites", "max_suites"),
    ("parking", "max_parking"),
    ("bathrooms", "max_bathrooms"),
    ("balconies", "max_balconies"),
    ("metro_m", "max_metro_m"),
]
