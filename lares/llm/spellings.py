"""Grouping spelling variants: words one edit apart, each led to the form that is far more usual.

Letters are hashed to a few symbols, so that a word has few different one-edit
neighbours. These are joined with the reduced vocabulary, and what meets is
verified on the words as they are written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lares.llm.staging import stage

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = 8
BASE = 0x9E3779B97F4A7C15  # of the number that stands for a reduced word


def document_words(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``min_length`` letters in whole texts, A-Z lower-cased.

    Repeats are kept; a null text has no words.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", CAPITALS, CAPITALS.lower())
    )


def neighbourhoods(words: list[str], symbols: int = SYMBOLS) -> tuple[np.ndarray, list[np.ndarray]]:
    """A number for each word's reduced form, and those for all reduced forms that one edit may lead to.

    Each pair of words is found from one side, and only once: the longer word
    lists deletions, and of two equally long ones that with the lower symbol at
    the place where they differ lists the other. The form itself belongs to the
    neighbourhood, as an edit may not change it.
    """
    own = np.empty(len(words), "u8")
    near: list[np.ndarray] = [own[:0]] * len(words)
    lengths = np.fromiter(map(len, words), "i8", len(words))
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        letters = np.array([words[k] for k in rows], f"U{length}").view("u4").reshape(-1, length)
        reduced = (letters % symbols + 1).astype("u8")
        powers = np.array([pow(BASE, k, 2**64) for k in range(length)], "u8")
        worth = reduced * powers
        whole = worth.sum(axis=1, dtype="u8")
        own[rows] = whole

        # Without place k, all that follow move down by one. Of equal symbols in a row only the last one goes.
        moved = np.zeros_like(worth)
        moved[:, 1:] = reduced[:, 1:] * powers[:-1]
        left = np.cumsum(worth, axis=1, dtype="u8") - worth
        right = moved.sum(axis=1, dtype="u8")[:, None] - np.cumsum(moved, axis=1, dtype="u8")
        last = np.ones(reduced.shape, bool)
        last[:, :-1] = reduced[:, :-1] != reduced[:, 1:]

        steps = np.arange(1, symbols, dtype="u8")
        replaced = whole[:, None, None] + steps * powers[:, None]
        higher = reduced[:, :, None] + steps <= symbols

        found = np.concatenate([whole[:, None], left + right, replaced.reshape(len(rows), -1)], axis=1)
        valid = np.concatenate([np.ones((len(rows), 1), bool), last, higher.reshape(len(rows), -1)], axis=1)
        parts = np.split(found[valid], np.cumsum(valid.sum(axis=1))[:-1])
        for row, part in zip(rows.tolist(), parts):
            near[row] = part
    return own, near


def near_words(words: DataFrame, symbols: int = SYMBOLS) -> DataFrame:
    """All pairs of ``words`` (word, n; each word once) that differ by exactly one inserted, deleted or replaced letter.

    Columns ``word``, ``near`` and ``near_n``; every pair stands in both directions.
    """

    def reduce(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own, near = neighbourhoods(frame["word"].tolist(), symbols)
            yield frame.assign(own=own.view("i8"), near=[part.view("i8") for part in near])

    reduced = stage(words.select("word", "n").mapInPandas(reduce, "word string, n long, own long, near array<long>"), "reduced")
    asking = reduced.select("word", "n", F.posexplode("near").alias("place", "own"))
    asked = reduced.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "own")
    # Two words of one reduced form, which stands first, list each other; one listing counts.
    met = asking.join(asked, "own").where("place > 0 or word < other").where(F.levenshtein("word", "other", 1) == 1)
    pair = lambda *columns: F.struct(*[F.col(c).alias(name) for c, name in zip(columns, ("word", "near", "near_n"))])
    return met.select(F.inline(F.array(pair("word", "other", "other_n"), pair("other", "word", "n"))))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that ``forms`` (word, form) lead to from it; there must be no circles.

    Each round doubles the steps taken, so rounds grow with the logarithm of the longest chain.
    """
    links = stage(forms.toDF("word", "root"), "roots")
    while True:
        further = links.toDF("root", "next")
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = stage(
            links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots"
        )


def group_spellings(words: DataFrame, min_length: int = 7, min_count: int = 2, times: int = 10) -> DataFrame:
    """The usual spelling of each distinct word in ``words``, which has a row (column ``word``) per occurrence.

    Words of fewer than ``min_length`` letters or ``min_count`` occurrences take no
    part; a null is no word. A word's ``form`` is the most frequent word one edit
    away (ties: smallest in code-point order), if that has at least ``times`` its
    occurrences, else null. ``root`` is the last form reached from form to form,
    or the word itself. Also returns ``n``, ``n_near`` (words one edit away) and ``form_n``.
    """
    counted = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stage(counted.where(F.col("n") >= min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    around = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.order") >= times * F.col("n")
    found = counted.join(around, "word", "left").select(
        "word",
        F.when(usual, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n"),
    )
    found = stage(found, "spellings")
    roots = follow(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
