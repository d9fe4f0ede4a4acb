"""Geocoding: pending addresses, gazetteer lookups, logged replies and outline tests.

Addresses are resolved once each: context is reduced to its distinct
addresses before any lookup, and coordinates go back to listing rows through
a many-to-one join on a table with one row per address. One condominium
address can carry a large share of all rows; because the address side is
unique per key, that address never multiplies rows, and adaptive execution
splits its partition when it is oversized.
"""

from __future__ import annotations

from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lares.functions.text import NO_MATCH, decode_geocode_reply, geocode_query, split_coordinates
from lares.operators.tasks import ship_package


def best_candidates(gazetteer: DataFrame) -> DataFrame:
    """Top hit per search text: the smallest rank (repeated identical rows count once)."""
    best = gazetteer.groupBy("query").agg(F.min(F.struct("rank", "lat", "lon")).alias("best"))
    return best.select("query", "best.lat", "best.lon")


def distinct_addresses(context: DataFrame) -> DataFrame:
    """Unique non-NULL addresses of context, compared exactly."""
    return context.select("address").where(F.col("address").isNotNull()).distinct()


def with_query(addresses: DataFrame) -> DataFrame:
    """Add the geocoder's search text for each address."""
    return addresses.withColumn("query", geocode_query("address"))


def geocode(addresses: DataFrame, candidates: DataFrame) -> DataFrame:
    """Each address with its query and the best candidate point (NULL when none)."""
    return with_query(addresses).join(candidates, "query", "left").select("address", "query", "lat", "lon")


def known_coordinates(trust: DataFrame) -> DataFrame:
    """One row per address that trust already holds a latitude for, with its point."""
    located = trust.where(F.col("lat").isNotNull()).groupBy("address").agg(
        F.min(F.struct("lat", "lon")).alias("p")
    )
    return located.select("address", "p.lat", "p.lon")


def pending_addresses(context: DataFrame, trust: DataFrame) -> DataFrame:
    """Distinct context addresses with no trust row carrying a latitude."""
    known = trust.where(F.col("lat").isNotNull()).select("address").distinct()
    return distinct_addresses(context).join(known, "address", "left_anti")


def lookup_known(context: DataFrame, trust: DataFrame) -> DataFrame:
    """Each context row with the coordinates its address already has in trust, if any."""
    known = known_coordinates(trust).withColumn("known", F.lit(True))
    return context.join(known, "address", "left").withColumn("known", F.coalesce("known", F.lit(False)))


def attach(context: DataFrame, points: DataFrame) -> DataFrame:
    """Inner-join context rows to resolved addresses; rows at other addresses are left out."""
    return context.join(points.where(F.col("lat").isNotNull()).select("address", "lat", "lon"), "address")


def attach_best(rows: DataFrame, candidates: DataFrame, salts: int = 8) -> DataFrame:
    """Rows with the best point of their address's query; rows without a point are left out.

    ``candidates`` has one row per query. It is repeated for each of ``salts``
    parts into which the rows of an address are dealt, so that a condominium with
    many rows isn't one task's work.
    """
    dealt = rows.withColumns({"_query": geocode_query("address"), "_salt": F.pmod(F.xxhash64("url"), F.lit(salts))})
    points = candidates.where("lat is not null").select(
        F.col("query").alias("_query"), "lat", "lon", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("_salt")
    )
    return dealt.join(points, ["_query", "_salt"]).drop("_query", "_salt")


# ---- logged service replies ---------------------------------------------


def decode_replies(replies: DataFrame) -> DataFrame:
    """Each reply's first hit as 'lat,lon' text ('0,0' no hit, '-' failure) and as doubles."""
    coord = decode_geocode_reply("reply")
    lat, lon = split_coordinates(F.col("coord_text"))
    return replies.withColumn("coord_text", coord).withColumns({"lat": lat, "lon": lon})


def usable_replies(replies: DataFrame) -> DataFrame:
    """Replies that give a point with both coordinates (no '0' or '-' latitude, no NULL or NaN)."""
    decoded = decode_replies(replies)
    lat_text = F.split_part(F.col("coord_text"), F.lit(","), F.lit(1))
    return decoded.where(
        ~lat_text.isin("0", "-")
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & ~F.isnan("lat")
        & ~F.isnan("lon")
    )


def latest_reply_points(replies: DataFrame) -> DataFrame:
    """Per query, the point of its latest usable reply (ties to the larger reply_id)."""
    good = usable_replies(replies)
    latest = good.groupBy("query").agg(
        F.max(F.struct("requested_at", "reply_id", "lat", "lon")).alias("r")
    )
    return latest.select("query", "r.lat", "r.lon")


def geocode_from_replies(addresses: DataFrame, replies: DataFrame) -> DataFrame:
    """Addresses resolved from the logged replies; those with only failures stay pending (no row)."""
    return with_query(addresses).join(latest_reply_points(replies), "query").select(
        "address", "query", "lat", "lon"
    )


def geocode_with_resolver(
    addresses: DataFrame,
    resolve: Callable[[str], str],
    partitions: int | None = None,
) -> DataFrame:
    """Resolve each address's query with a caller-supplied function returning the reply text.

    The function runs inside tasks, once per distinct address, and must be safe
    to call twice because Spark may retry a task. Its reply is decoded like a
    logged one. ``outcome`` is 'found', 'none' for an empty reply list, or 'failed'
    for an error or any other reply; only found addresses have a point.
    """
    ship_package(addresses.sparkSession)
    queries = with_query(addresses)
    if partitions:
        queries = queries.repartition(partitions, "query")

    def call(batches):
        for pdf in batches:
            out = []
            for q in pdf["query"]:
                try:
                    out.append(resolve(q))
                except Exception as exc:  # a failed call is a failed reply
                    out.append(f"error: {exc}")
            yield pd.DataFrame({"address": pdf["address"], "query": pdf["query"], "reply": out})

    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in ("address", "query", "reply")]
    )
    replies = queries.select("address", "query").mapInPandas(call, schema)
    decoded = decode_replies(replies)
    found = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    outcome = F.when(F.col("coord_text") == NO_MATCH, "none").when(found, "found").otherwise("failed")
    point = [F.when(F.col("outcome") == "found", F.col(c)).alias(c) for c in ("lat", "lon")]
    return decoded.withColumn("outcome", outcome).select("address", "query", "outcome", *point)


# ---- outlines -------------------------------------------------------------


def outline_edges(outlines: DataFrame) -> DataFrame:
    """Edges (lon, lat) to (lon2, lat2) of each closed ring, repeated vertices left out."""
    w = Window.partitionBy("outline_id").orderBy("seq")
    vertices = outlines.select("outline_id", "name", "seq", "lon", "lat").distinct()
    edges = vertices.withColumns({"lon2": F.lead("lon").over(w), "lat2": F.lead("lat").over(w)})
    return edges.where(F.col("lon2").isNotNull())


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / size).cast("long")


def _lon_at(e, y: Column) -> Column:
    """Where an edge that spans ``y`` meets it."""
    return (e["lon2"] - e["lon"]) * (y - e["lat"]) / (e["lat2"] - e["lat"]) + e["lon"]


def _spans(e, y: Column) -> Column:
    return (e["lat"] > y) != (e["lat2"] > y)


def outline_cells(outlines: DataFrame, size: float) -> DataFrame:
    """What each grid cell needs to know of a ring near it: ``outline_id``, ``name``, ``cx``, ``cy``, ``edges``, ``inside``.

    ``edges`` are those that touch the cell's box, and ``inside`` tells whether the
    cell's lower right corner lies within the ring. Cells that the ring neither
    touches nor holds are left out.
    """
    edges = outline_edges(outlines)
    e = {c: F.col(c) for c in ("lon", "lat", "lon2", "lat2")}
    ring = ["outline_id", "name"]
    rows = F.sequence(_cell(F.least("lat", "lat2"), size), _cell(F.greatest("lat", "lat2"), size))
    by_row = edges.withColumn("cy", F.explode(rows)).withColumn("bottom", F.col("cy") * size)

    # In a row of cells, an edge touches those between the longitudes at which it enters and leaves the row.
    level = F.col("lat") == F.col("lat2")
    lower = F.greatest("bottom", F.least("lat", "lat2"))
    upper = F.least(F.col("bottom") + size, F.greatest("lat", "lat2"))
    ends = [F.when(level, F.col("lon")).otherwise(_lon_at(e, lower)), F.when(level, F.col("lon2")).otherwise(_lon_at(e, upper))]
    touched = F.sequence(_cell(F.least(*ends), size), _cell(F.greatest(*ends), size))
    clipped = (
        by_row.withColumn("cx", F.explode(touched))
        .groupBy(*ring, "cx", "cy")
        .agg(F.collect_list(F.struct("lon", "lat", "lon2", "lat2")).alias("edges"))
    )

    # A corner is inside if an odd number of edges meets its row's lower side further right.
    met = by_row.where(_spans(e, F.col("bottom"))).withColumn("at", _lon_at(e, F.col("bottom")))
    crossings = met.groupBy(*ring, "cy").agg(F.collect_list("at").alias("at"))
    box = by_row.groupBy(*ring, "cy").agg(
        F.min(_cell(F.least(*ends), size)).alias("first"), F.max(_cell(F.greatest(*ends), size)).alias("last")
    )
    cells = box.join(crossings, [*ring, "cy"], "left").withColumn("cx", F.explode(F.sequence("first", "last")))
    right = (F.col("cx") + 1) * size
    beyond = F.size(F.filter(F.coalesce("at", F.array().cast("array<double>")), lambda at: at >= right))
    corners = cells.select(*ring, "cx", "cy", (beyond % 2 == 1).alias("inside"))
    return corners.join(clipped, [*ring, "cx", "cy"], "left").where("inside or edges is not null")


def _crossed(x: Column, y: Column, right: Column, bottom: Column, edges: Column) -> Column:
    """Number of edges on the way from a point along its latitude to the cell's right side, and down that to the corner.

    An edge on the right side belongs to the next cell. One that runs through it
    is passed if it lies above one end of the way down and not above the other.
    """

    def step(count, e):
        across = _spans(e, y) & (x < _lon_at(e, y)) & (_lon_at(e, y) < right)
        through = (e["lon"] >= right) != (e["lon2"] >= right)
        end = F.when(e["lon"] >= right, e["lat"]).otherwise(e["lat2"])
        above = lambda height: (_spans(e, height) & (_lon_at(e, height) >= right)) != (end > height)
        return count + across.cast("int") + (through & (above(bottom) != above(y))).cast("int")

    return F.aggregate(edges, F.lit(0), step)


def locate(points: DataFrame, outlines: DataFrame, cell_size: float = 0.05) -> DataFrame:
    """Pair each point (lon, lat) with every outline ring that strictly contains it.

    A spatial equi-join by grid cell. A cell knows the edges that touch it and
    whether its corner is inside, so a point is tested against the edges of its
    own cell alone, however many the ring has.
    """
    located = points.withColumns({"cx": _cell(F.col("lon"), cell_size), "cy": _cell(F.col("lat"), cell_size)})
    pairs = located.join(outline_cells(outlines, cell_size), ["cx", "cy"])
    right, bottom = (F.col("cx") + 1) * cell_size, F.col("cy") * cell_size
    crossed = F.coalesce(_crossed(F.col("lon"), F.col("lat"), right, bottom, F.col("edges")), F.lit(0))
    return pairs.where(F.col("inside") != (crossed % 2 == 1)).drop("cx", "cy", "edges", "inside")


def within_outline(points: DataFrame, outlines: DataFrame, outline_id: int = 0, cell_size: float = 0.05) -> DataFrame:
    """Rows whose (lon, lat) lies strictly inside one outline (the city outline by default)."""
    ring = outlines.where(F.col("outline_id") == outline_id)
    hits = locate(points, ring, cell_size)
    return hits.drop("outline_id", "name")
