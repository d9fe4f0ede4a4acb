"""Extraction from fetched pages: result pages to links, detail pages to landing records.

Each page is parsed once, inside a ``mapInPandas`` task (the "DOM pass"), and
every selector is read from that one parse; everything after the pass is
native Spark. Selectors are parameters because a portal's class names change.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lares.functions import dom
from lares.functions.parsers import strict_int
from lares.functions.text import (
    format_snapshot_date,
    negate_features,
    neighbourhood_token,
    serialize_list,
    tokenize_address,
)
from lares.operators.tasks import ship_package


@dataclass(frozen=True)
class Selectors:
    """Class attributes (matched whole) that locate each field on the portal's pages."""

    site_root: str = "https://imoveis.example"
    header: str = "cab-endereco grid-9"
    prices: tuple[str, ...] = ("tx-preco tx-h3 destaque", "preco-b valor", "preco-c valor")
    grid: str = "grade-carac"
    card: str = "card-acao area-card"
    pager: str = "pg-link pg-total"
    page_param: str = "pagina="


DEFAULT_SELECTORS = Selectors()

# Pages whose fields a task holds at a time.
PAGES_AT_ONCE = 200

CELL = T.StructType([T.StructField("text", T.StringType()), T.StructField("absent", T.BooleanType())])


def few_at_once(frames: Iterator[pd.DataFrame], rows: int = PAGES_AT_ONCE) -> Iterator[pd.DataFrame]:
    """The same rows in frames of at most ``rows``, so that what is read from them is handed on sooner."""
    for frame in frames:
        for at in range(0, len(frame), rows):
            yield frame.iloc[at : at + rows].reset_index(drop=True)


def _detail_schema(n_prices: int) -> T.StructType:
    return T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("has_html", T.BooleanType()),
            T.StructField("header", T.StringType()),
            *[T.StructField(f"price_{i}", T.StringType()) for i in range(n_prices)],
            T.StructField("has_grid", T.BooleanType()),
            T.StructField("cells", T.ArrayType(CELL)),
        ]
    )


def read_detail_pages(pages: DataFrame, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """One row per detail page with every extracted field, from a single parse of each page.

    Input columns: page_id, url, fetched_at, status, html. The html column does
    not leave the pass.
    """
    ship_package(pages.sparkSession)
    n_prices = len(sel.prices)
    schema = _detail_schema(n_prices)
    header_cls, price_cls, grid_cls = sel.header, list(sel.prices), sel.grid

    def read_batches(batches):
        for pdf in few_at_once(batches):
            rows = [dom.detail_fields(h, header_cls, price_cls, grid_cls) for h in pdf["html"]]
            out = pd.DataFrame(
                {
                    "page_id": pdf["page_id"],
                    "url": pdf["url"],
                    "fetched_at": pdf["fetched_at"],
                    "status": pdf["status"],
                    "has_html": pdf["html"].notna(),
                    "header": [r["header"] for r in rows],
                }
            )
            for i in range(n_prices):
                out[f"price_{i}"] = [r["prices"][i] for r in rows]
            out["has_grid"] = [r["has_grid"] for r in rows]
            out["cells"] = [r["cells"] for r in rows]
            yield out

    cols = pages.select(
        F.col("page_id").cast("long"),
        "url",
        "fetched_at",
        F.col("status").cast("int"),
        "html",
    )
    return cols.mapInPandas(read_batches, schema)


def read_search_pages(pages: DataFrame, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """One row per result page: its card hrefs in page order and the pager's total text."""
    ship_package(pages.sparkSession)
    schema = T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("hrefs", T.ArrayType(T.StringType())),
            T.StructField("pager", T.StringType()),
        ]
    )
    card_cls, pager_cls = sel.card, sel.pager

    def read_batches(batches):
        for pdf in few_at_once(batches):
            rows = [dom.search_fields(h, card_cls, pager_cls) for h in pdf["html"]]
            yield pd.DataFrame(
                {
                    "page_id": pdf["page_id"],
                    "url": pdf["url"],
                    "fetched_at": pdf["fetched_at"],
                    "hrefs": [r["hrefs"] for r in rows],
                    "pager": [r["pager"] for r in rows],
                }
            )

    cols = pages.select(F.col("page_id").cast("long"), "url", "fetched_at", "html")
    return cols.mapInPandas(read_batches, schema)


# ---- result pages -------------------------------------------------------


def page_count(search: DataFrame) -> DataFrame:
    """Number of result pages read from the pager anchor (NULL when missing or not an integer)."""
    return search.select("page_id", strict_int("pager").alias("page_count"))


def expand_page_urls(search: DataFrame, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """URLs of every result page of a crawl, from its first page's URL and page count."""
    first = search.select("page_id", "url", strict_int("pager").alias("page_count")).where(
        F.col("url").endswith(sel.page_param + "1") & (F.col("page_count") >= 1)
    )
    template = F.expr("substring(url, 1, length(url) - 1)")
    return first.select(
        F.col("page_id").alias("source_page_id"),
        F.explode(F.sequence(F.lit(1), F.col("page_count"))).alias("page_no"),
        template.alias("template"),
    ).select(
        "source_page_id",
        "page_no",
        F.concat(F.col("template"), F.col("page_no").cast("string")).alias("url"),
    )


def listing_links(search: DataFrame, sel: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Card links of each result page in page order (pos from 0), site root prepended.

    A card without href keeps its position but gives no row; repeats stay.
    """
    return (
        search.select("page_id", "fetched_at", F.posexplode("hrefs").alias("pos", "href"))
        .where(F.col("href").isNotNull())
        .select(
            "page_id",
            F.col("pos").cast("int").alias("pos"),
            F.concat(F.lit(sel.site_root), F.col("href")).alias("url"),
            "fetched_at",
        )
    )


# ---- detail pages -------------------------------------------------------


def price_fallback(detail: DataFrame, n_prices: int = len(DEFAULT_SELECTORS.prices)) -> F.Column:
    """Price text of the first price class that occurs on the page, in the given order."""
    return F.coalesce(*[F.col(f"price_{i}") for i in range(n_prices)])


def feature_cells(detail: DataFrame) -> DataFrame:
    """One row per direct child of the feature grid: pos, text, absent marker."""
    return detail.where(F.col("has_grid")).select(
        "page_id", F.posexplode("cells").alias("pos", "cell")
    ).select("page_id", F.col("pos").cast("int").alias("pos"), "cell.text", "cell.absent")


def feature_lists(detail: DataFrame) -> DataFrame:
    """Each page's feature strings, absent cells written 'Não - text'; pages without a grid drop out."""
    return detail.where(F.col("has_grid")).select("page_id", negate_features("cells").alias("features"))


def assemble_records(detail: DataFrame, ok_status: int = 200) -> DataFrame:
    """The landing record (without its day) of every fetched page with a feature grid.

    address_raw and features_raw are list text, neighbourhood_raw is the
    compact second-last address token. Missing fields are NULL, never shifted.
    """
    tokens = tokenize_address(F.col("header"))
    return detail.where((F.col("status") == ok_status) & F.col("has_grid")).select(
        "page_id",
        "url",
        "fetched_at",
        serialize_list(tokens).alias("address_raw"),
        neighbourhood_token(tokens).alias("neighbourhood_raw"),
        price_fallback(detail).alias("price_raw"),
        serialize_list(negate_features("cells")).alias("features_raw"),
    )


def stamp_day(records: DataFrame, day_col: str = "fetched_at") -> DataFrame:
    """Put the run day, as 'dd/MM/yyyy' text, in front of each record."""
    others = [c for c in records.columns if c != day_col]
    return records.select(format_snapshot_date(F.col(day_col)).alias("snapshot_date"), *others)


def extraction_errors(detail: DataFrame) -> DataFrame:
    """One row per detail page and landing field that could not be extracted.

    Fields are 'address' (no header), 'neighbourhood' (fewer than two address
    tokens), 'price' (no price class) and 'features' (no grid); a page with no
    HTML at all reports 'page'.
    """
    tokens = tokenize_address(F.col("header"))
    missing = F.array(
        F.when(F.col("header").isNull(), F.lit("address")),
        F.when(neighbourhood_token(tokens).isNull(), F.lit("neighbourhood")),
        F.when(price_fallback(detail).isNull(), F.lit("price")),
        F.when(~F.col("has_grid"), F.lit("features")),
    )
    fields = F.when(F.col("has_html"), F.array_compact(missing)).otherwise(F.array(F.lit("page")))
    return detail.select("page_id", "url", "status", F.explode(fields).alias("field"))


def pair_links_with_pages(
    links: DataFrame, detail: DataFrame, ok_status: int = 200, same_day: bool = True
) -> DataFrame:
    """Follow each card link to the latest good detail fetch of its url for that crawl day.

    ``same_day=True`` pairs a link with fetches on the result page's calendar
    day; ``False`` takes fetches up to the end of that day. Links with no such
    fetch are left out. Ties go to the larger page_id.
    """
    l = links.withColumn("day", F.to_date("fetched_at")).drop("fetched_at")
    d = detail.where(F.col("status") == ok_status).select(
        F.col("page_id").alias("detail_page_id"),
        F.col("url").alias("d_url"),
        F.col("fetched_at").alias("d_fetched_at"),
    ).withColumn("d_day", F.to_date("d_fetched_at"))
    # Reduce fetches to one per (url, day) before pairing: the join then has
    # one candidate per link on the same-day path.
    best_per_day = d.groupBy("d_url", "d_day").agg(
        F.max_by(F.col("detail_page_id"), F.struct("d_fetched_at", "detail_page_id")).alias("detail_page_id"),
        F.max(F.struct("d_fetched_at", "detail_page_id")).alias("latest"),
    )
    if same_day:
        cond = (F.col("url") == F.col("d_url")) & (F.col("day") == F.col("d_day"))
        return l.join(best_per_day, cond, "inner").select("page_id", "pos", "url", "detail_page_id", "day")
    # Up to the end of the day: an as-of lookup. Fetch days and link days of a
    # url are merged in day order (fetches first on the same day) and each link
    # day takes the last fetch seen so far.
    keys = l.select("url", "day").distinct().withColumn("latest", F.lit(None).cast(best_per_day.schema["latest"].dataType))
    fetches = best_per_day.select(F.col("d_url").alias("url"), F.col("d_day").alias("day"), "latest")
    timeline = fetches.withColumn("is_link", F.lit(0)).unionByName(
        keys.withColumn("is_link", F.lit(1))
    )
    w = Window.partitionBy("url").orderBy("day", "is_link").rowsBetween(Window.unboundedPreceding, 0)
    best = (
        timeline.withColumn("found", F.last("latest", ignorenulls=True).over(w))
        .where((F.col("is_link") == 1) & F.col("found").isNotNull())
        .select("url", "day", F.col("found.detail_page_id").alias("detail_page_id"))
    )
    return l.join(best, ["url", "day"], "inner").select("page_id", "pos", "url", "detail_page_id", "day")
