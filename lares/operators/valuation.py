"""What an apartment is worth: a price model learned from past sightings.

The logarithm of the price is a linear function of the apartment's features, with a
level of its own for each neighbourhood. Asking prices of the listings to be valued
play no part, so an estimate can be held against them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import RFormula
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# All that describes an apartment apart from its prices.
TRAITS = ["neighbourhood", "area_m2", "bedrooms", "suites", "parking", "bathrooms", "balconies", "furnished", "concierge", "metro_m"]

# Distances to the metro above this say no more than that it is far, or not stated.
FAR_FROM_METRO_M = 3000

FORMULA = (
    "log_price ~ log_area + bedrooms + suites + parking + bathrooms + balconies"
    " + metro_km + near_metro + furnished + concierge + neighbourhood"
)


def _described(rows: DataFrame) -> DataFrame:
    """Traits in the form in which they enter the model."""
    near = F.col("metro_m") < FAR_FROM_METRO_M
    return rows.withColumns({
        "log_area": F.ln("area_m2"),
        "near_metro": near.cast("int"),
        "metro_km": F.when(near, F.col("metro_m") / 1000).otherwise(F.lit(0.0)),
    })


def value_new(seen: DataFrame, learn_until: dt.date) -> DataFrame:
    """Listings first seen after ``learn_until`` with that day, their lowest price on it and the price to expect.

    Learns from each listing's distinct prices and traits up to ``learn_until``, so a
    listing doesn't count more for being on sale longer. An estimate stays within the
    prices learned from; it is NULL if there are none. ``seen`` holds sightings and is
    read several times, so pass a stored table.
    """
    usable = seen.where("price > 0 and area_m2 > 0 and bedrooms is not null")
    first = usable.groupBy("url").agg(F.min("snapshot_date").alias("first_seen")).where(F.col("first_seen") > F.lit(learn_until))
    new = (
        usable.join(first, "url").where("snapshot_date = first_seen")
        .groupBy("url", "first_seen")
        .agg(F.min("price").alias("price"), F.min(F.struct(*TRAITS)).alias("traits"))
        .select("url", "first_seen", "price", "traits.*")
    )
    past = usable.where(F.col("snapshot_date") <= F.lit(learn_until)).select("url", "price", *TRAITS).distinct()
    known = _described(past).withColumn("log_price", F.ln("price"))
    lowest, highest = known.agg(F.min("log_price"), F.max("log_price")).first()
    if lowest is None:
        return new.select("url", "first_seen", "price", F.lit(None).cast("double").alias("estimate"))
    # Neighbourhoods not seen before are valued as an average one.
    formula = RFormula(formula=FORMULA, labelCol="log_price", handleInvalid="keep")
    line = LinearRegression(labelCol="log_price", regParam=0.001, predictionCol="log_estimate")
    model = Pipeline(stages=[formula, line]).fit(known)
    within = F.least(F.greatest("log_estimate", F.lit(lowest)), F.lit(highest))
    return model.transform(_described(new)).select("url", "first_seen", "price", F.exp(within).alias("estimate"))
