"""Crawl losses and recovered rows against plain calculations, on ordinary and on odd tables."""

import datetime as dt
import re
from collections import Counter

import pandas as pd
import pytest

import rules
from lares.jobs import pages
from lares.operators import crawl
from lares.operators import pages as P


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def file_day(name):
    found = re.search(r"webscraping([0-9]{2})-([0-9]{2})-([0-9]{4})\.csv\Z", name)
    return rules.snapshot_day("/".join(found.groups())) if found else None


def _fetched(folder):
    """Pages of each url in the order of their fetches."""
    detail = pd.read_parquet(f"{folder}/detail_pages.parquet").sort_values(["fetched_at", "page_id"])
    return {url: list(rows.itertuples()) for url, rows in detail.groupby("url")}


def test_crawl_losses(spark, folder):
    landing = pd.read_parquet(f"{folder}/landing_rows.parquet")
    landed = {(url, file_day(name)) for url, name in zip(landing["url"], landing["file_name"])}
    search = pd.read_parquet(f"{folder}/search_pages.parquet").set_index("page_id")["fetched_at"]
    with_record = {r.page_id for r in pages.listing_record_assemble(spark, folder).collect()}
    fetched = _fetched(folder)
    expected = set()
    for link in pages.html_listing_links(spark, folder).collect():
        day = search[link.page_id].date()
        if (link.url, day) not in landed:
            past = [p for p in fetched.get(link.url, []) if p.fetched_at.date() <= day]
            good = [p for p in past if p.status == 200]
            step = "not written" if good and good[-1].page_id in with_record else "no features" if good else "fetch failed"
            expected.add((link.url, day, step if past else "not fetched"))
    got = pages.crawl_losses(spark, folder).collect()
    assert len(got) == len(expected) > 0 and {tuple(r) for r in got} == expected


def test_recovered_rows(spark, folder):
    fields = ["address_raw", "neighbourhood_raw", "price_raw"]
    records = {r.page_id: r for r in pages.listing_record_assemble(spark, folder).collect()}
    fetched = _fetched(folder)
    expected = Counter()
    for row in pd.read_parquet(f"{folder}/landing_rows.parquet").astype(object).itertuples():
        if row.url is None or row.url == "Link_Apto":
            continue
        filled = []
        day = rules.snapshot_day(row.snapshot_date)
        if day is None:
            day = file_day(row.file_name)
            filled.append("snapshot_date")
        if day is None:
            continue
        known = [p.page_id for p in fetched.get(row.url, []) if p.page_id in records and p.fetched_at.date() <= day]
        values = {name: getattr(row, name) for name in fields}
        for name in fields:
            if values[name] is None and known and records[known[-1]][name] is not None:
                values[name] = records[known[-1]][name]
                filled.append(name)
        whole = None not in values.values() and rules.address(values["address_raw"]) and rules.furnished(row.features_raw)
        if filled and whole:
            expected[day, row.url, *values.values(), row.features_raw, tuple(filled)] += 1
    got = Counter((*r[:6], tuple(r.filled)) for r in pages.recover_rejected_rows(spark, folder).collect())
    assert expected and got == expected


def test_each_step_that_loses_a_listing(spark):
    """Pages made up for the test; every listing is linked on 2 June."""
    june = lambda day: dt.datetime(2023, 6, day, 23, 59)
    grid = "<div class='grade-carac'><div>1 quarto</div></div>"
    fetches = [
        (1, "late", june(3), 200, grid), (2, "failed", june(1), 500, grid), (3, "failed", june(2), None, grid),
        (4, "bare", june(1), 200, grid), (5, "bare", june(2), 200, "<p>"), (6, "empty", june(2), 200, None),
        (7, "kept", june(1), 200, "<p>"), (8, "kept", june(1), 200, grid), (9, "kept", june(2), 404, None),
        (10, "landed", june(1), 200, grid),
    ]
    detail = spark.createDataFrame(fetches, "page_id long, url string, fetched_at timestamp, status int, html string")
    urls = ["late", "failed", "bare", "empty", "kept", "landed", "landed", "misfiled"]
    links = spark.createDataFrame([(url, june(2)) for url in urls], "url string, fetched_at timestamp")
    files = [("landed", "x/webscraping02-06-2023.csv"), ("kept", "webscraping01-06-2023.csv"), ("misfiled", "webscraping02-06-2023.csv.bak")]
    got = crawl.losses(links, P.read_detail_pages(detail), spark.createDataFrame(files, "url string, file_name string"))
    assert {r.url: r.step for r in got.collect()} == {
        "late": "not fetched", "misfiled": "not fetched", "failed": "fetch failed",
        "bare": "no features", "empty": "no features", "kept": "not written",
    }
