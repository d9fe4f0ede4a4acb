"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects a document when one of its shares (symbols, capitals, repeated
lines, repeated words) passes a cutoff. For each language and share, cutoffs
from a fixed list are tested on the documents labelled good: with ``n`` of them
and ``k`` rejected, the chance of so few rejections at a false-rejection rate of
``risk`` is a binomial tail. A cutoff counts only if that tail is below the
allowed error divided by the number of all tests, so with that confidence no
language loses more good documents than stated. Among certified cutoffs the one
that removes most documents labelled bad is used; without one, the share rejects
nothing. All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lares.llm.staging import stage

SPACE = " \t\n\x0b\f\r"
SPACES = "[ \\t\\n\\x0B\\f\\r]+"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

# False rejections allowed over all rules of a language, and the chance of being wrong about that.
RISK = 0.02
ERROR = 0.05

CUTOFFS = [0.02, 0.05, 0.1, 0.15, 0.2, 0.25, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]


def _removed(text: Column, letters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, letters, ""))


def repeated_words(windows: str) -> Column:
    """Words covered by windows whose hash occurs twice; ``windows`` holds (hash, at) sorted by hash."""
    w = F.col(windows)
    same = lambda x, at: F.coalesce(F.get(w, at)["hash"] == x["hash"], F.lit(False))
    repeated = F.filter(w, lambda x, k: same(x, k - 1) | same(x, k + 1))
    places = F.array_sort(F.transform(repeated, lambda x: x["at"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
    add = lambda a, at: F.struct(at.alias("last"), (a["total"] + F.least(F.lit(WINDOW), at - a["last"])).alias("total"))
    return F.aggregate(places, start, add, lambda a: a["total"])


def measure(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, capitals, repeated lines and words.

    Null texts count as empty. Keeps doc_id and lang.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    cut = docs.select(
        "doc_id",
        "lang",
        F.filter(F.split(text, SPACES), lambda x: x != "").alias("words"),
        (F.length(F.translate(text, SPACE, ""))).cast("long").alias("word_chars"),
        _removed(text, SYMBOLS).cast("long").alias("n_symbols"),
        _removed(text, CAPITALS).cast("long").alias("n_capitals"),
        lines.alias("lines"),
    )
    n = F.size("words")
    hashed = F.transform(F.sequence(F.lit(1), n - WINDOW + 1), lambda k: F.xxhash64(F.slice("words", k, WINDOW)))
    counted = cut.select(
        "doc_id",
        "lang",
        n.cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(n >= WINDOW, hashed).alias("hashes"),
    )
    ordered = F.array_sort(F.transform("hashes", lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
    repeats = F.size("hashes") > F.size(F.array_distinct("hashes"))
    return (
        counted.withColumn("windows", F.when(repeats, ordered))
        .withColumn("n_repeat_words", F.coalesce(repeated_words("windows"), F.lit(0)).cast("long"))
        .drop("hashes", "windows")
    )


def shares() -> dict[str, Column]:
    """The shares that rules test, each between 0 and about 1."""
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return {
        "symbols": per("n_symbols", "word_chars"),
        "capitals": per("n_capitals", "word_chars"),
        "lines": per("n_dup_lines", "n_lines"),
        "words": per("n_repeat_words", "n_words"),
    }


def binomial_tail(k: Column, n: Column, rate: float) -> Column:
    """Exact P(X <= k) for X binomial with ``n`` trials, summed in logarithms."""
    odds = F.log(F.lit(rate / (1 - rate)))
    start = n * F.log(F.lit(1 - rate))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(term, a["sum"]), F.least(term, a["sum"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    steps = F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(steps, F.struct(start.alias("term"), start.alias("sum")), add, lambda a: F.exp(a["sum"]))


def certified_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """One row per language with the certified cutoff of each share, or null.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows with nulls are left out.
    """
    rules = shares()
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    level = lambda x: F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c < x))
    tested = F.explode(F.array(*(F.struct(F.lit(n).alias("rule"), level(x).alias("level")) for n, x in rules.items())))
    counts = (
        measured.join(known, "doc_id")
        .select("lang", "quality", tested.alias("t"))
        .groupBy("lang", "t.rule", "t.level")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    # Complete the levels, so that each cutoff has a row.
    every = F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS)))).alias("level")
    grid = counts.select("lang", "rule").distinct().select("lang", "rule", every)
    counts = grid.alias("g").join(
        counts.alias("c"),
        F.col("g.lang").eqNullSafe(F.col("c.lang"))
        & (F.col("g.rule") == F.col("c.rule"))
        & (F.col("g.level") == F.col("c.level")),
        "left",
    ).select("g.*", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("bad", F.lit(0)).alias("bad"))
    group = Window.partitionBy("lang", "rule")
    above = group.orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, 0)
    totals = counts.select(
        "lang",
        "rule",
        "level",
        F.sum("good").over(group).alias("n"),
        F.sum("good").over(above).alias("k"),
        F.sum("bad").over(above).alias("caught"),
    ).where("level > 0")
    per_rule = risk / len(rules)
    tests = F.size(F.collect_set(F.struct("lang")).over(Window.partitionBy(F.lit(1)))) * (len(rules) * len(CUTOFFS))
    tail = F.when(F.col("k") <= F.col("n") * per_rule, binomial_tail(F.col("k"), F.col("n"), per_rule)).otherwise(1.0)
    passed = totals.withColumn("tests", tests).where((tail <= error / F.col("tests")) & (F.col("caught") > 0))
    best = passed.groupBy("lang", "rule").agg(F.max(F.struct("caught", "level")).alias("best"))
    cutoff = F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("best.level"))
    return best.groupBy("lang").pivot("rule", list(rules)).agg(F.first(cutoff))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base_failed and kept for every row of ``docs`` (doc_id, text, lang).

    The base rule fails texts of fewer than 20 words and those with over 30 in
    100 words repeated. Other texts are kept unless a certified rule of their
    language rejects them. A null language is a language of its own.
    """
    measured = stage(measure(docs), "measures")
    cutoffs = certified_cutoffs(measured, labels).withColumnRenamed("lang", "_lang")
    cutoffs = cutoffs.withColumnsRenamed({name: f"_{name}" for name in shares()})
    rejected = F.lit(False)
    for name, share in shares().items():
        rejected = rejected | F.coalesce(share > F.col(f"_{name}"), F.lit(False))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    # One row per language.
    return measured.join(F.broadcast(cutoffs), F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~rejected).alias("kept"),
    )
