"""Mining phrases whose words belong together, by prefix-free parsing.

Texts are cut where a pair of words has a certain hash, so equal passages are cut
alike, wherever they stand. Each chunk runs on for a few words into the next one,
and Spark keeps every distinct chunk once with its frequency. Phrases are counted
inside these chunks, weighted by frequency; a phrase counts where it starts, and
never in the words that only run on.

Phrases are counted by 64-bit hashes. With each frequent one the first part of
the chunks that holds it is stored, and that part alone writes out its words. So the rows
written grow with the number of frequent phrases, not with that of tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lares.llm.hashing import find_sorted, hash_spans, mixed
from lares.llm.ngrams import HELD, chunks, count_ranges, even_bounds, parted_chunks
from lares.llm.staging import stage
from lares.session import scratch_path

# In chunks, A-Z are lower-cased, a space parts two words and a stop two phrases; no word holds either.
SPACE, STOP = b" ."
PLAIN = bytes.maketrans(b"\t,;:!?\n\v\f\r" + bytes(range(65, 91)), b" " + b"." * 9 + bytes(range(97, 123)))

# Words of the longest phrase, and the average distance of two cuts.
LONGEST = 4
EVERY = 32

# Phrases that a task adds up before handing on.
WRITTEN = 500_000

PHRASES = "lang string, phrase string, size int, n long"


def parse(texts: list[str | None], every: int = EVERY) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Chunks of the texts: places of the texts, the chunks, and how many words of each don't run on."""
    parts = [(text or "").encode("utf-8", "replace").translate(PLAIN) for text in texts]
    data = b".".join([b"", *parts, b""])
    raw = np.frombuffer(data, "u1")
    apart = (raw == SPACE) | (raw == STOP)
    edges = np.flatnonzero(apart[1:] != apart[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, "i8"), [], np.empty(0, "i8")
    text = np.searchsorted(np.cumsum([len(part) + 1 for part in parts]), starts)
    piece = np.cumsum(raw == STOP)[starts]

    # A text's last word has none after it, so it never starts a chunk of its own.
    found = hash_spans(data, starts, ends)
    cut = np.append((mixed(found[:-1], found[1:]) % np.uint64(every) == 0) & (text[:-1] == text[1:]), False)
    cut[0] = True
    cut[1:] |= text[:-1] != text[1:]
    first = np.flatnonzero(cut)
    following = np.append(first[1:], len(starts))
    last = np.minimum(following + LONGEST - 1, np.searchsorted(piece, piece[following - 1], "right")) - 1

    # One space or stop is left between two words.
    raw, kept = raw.copy(), ~apart
    raw[ends] = np.where(np.diff(piece, append=-1), STOP, SPACE)
    kept[ends] = True
    upto = np.cumsum(ends - starts + 1)
    short = raw[kept].tobytes()
    spans = zip((upto - ends + starts - 1)[first].tolist(), (upto - 1)[last].tolist())
    return text[first], [short[a:b].decode() for a, b in spans], following - first


def phrase_dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of all whole texts per language with their frequency: ``lang``, ``chunk``, ``kept``, ``n``."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            langs, at = frame["lang"].to_numpy(object), 0
            for texts in chunks(frame["text"].tolist()):
                place, found, kept = parse(texts)
                yield pd.DataFrame({"lang": langs[at + place], "chunk": found, "kept": kept})
                at += len(texts)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    parsed = texts.mapInPandas(cut, "lang string, chunk string, kept int")
    return parsed.groupBy("lang", "chunk", "kept").agg(F.count("*").alias("n"))


class ChunkPhrases:
    """All phrases of 1 to LONGEST words that start in the kept parts of some chunks.

    ``rows`` hold frequency, kept words, chunk and language, a line each.
    """

    def __init__(self, rows: list[str]):
        n, kept, parts, self.langs = zip(*[row.split("\n", 3) for row in rows])
        self.data = ".".join([*parts, ""]).encode()
        raw = np.frombuffer(self.data, "u1")
        self.word_ends = np.flatnonzero((raw == SPACE) | (raw == STOP))
        self.word_starts = np.concatenate([[0], self.word_ends[:-1] + 1])
        lengths = np.fromiter((part.count(" ") + part.count(".") + 1 for part in parts), "i8", len(parts))
        found = hash_spans(self.data, self.word_starts, self.word_ends)
        goes_on = raw[self.word_ends] == SPACE
        self.chunk = np.repeat(np.arange(len(parts)), lengths)
        self.n = np.array(n, "i8")
        starts = np.cumsum(lengths) - lengths
        at = np.flatnonzero(np.arange(len(found)) - starts[self.chunk] < np.array(kept, "i8")[self.chunk])
        seeds = {lang: xxhash.xxh64_intdigest(lang) for lang in set(self.langs)}
        keys = mixed(np.array([seeds[lang] for lang in self.langs], "u8")[self.chunk[at]], found[at])
        self.starts, self.keys = [at], [keys]
        for size in range(1, LONGEST):
            more = goes_on[at + size - 1]
            at, keys = at[more], keys[more]
            keys = mixed(keys, found[at + size])
            self.starts.append(at)
            self.keys.append(keys)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys and frequencies of all phrases, repeats included."""
        return np.concatenate(self.keys), self.n[self.chunk[np.concatenate(self.starts)]]

    def totals(self) -> list[tuple]:
        """Number of words per language, as rows of PHRASES with an empty phrase."""
        langs, place = np.unique(np.array(self.langs, object), return_inverse=True)
        totals = np.zeros(len(langs), "i8")
        np.add.at(totals, place[self.chunk[self.starts[0]]], self.n[self.chunk[self.starts[0]]])
        return [(lang, "", 0, int(n)) for lang, n in zip(langs, totals)]

    def distinct(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each size: distinct sorted keys, their frequencies, and a place where each phrase starts."""
        for size, (at, keys) in enumerate(zip(self.starts, self.keys), 1):
            if len(at):
                order = np.argsort(keys)
                ranked = keys[order]
                firsts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
                yield size, ranked[firsts], np.add.reduceat(self.n[self.chunk[at[order]]], firsts), at[order[firsts]]

    def write(self, starts: np.ndarray, size: int) -> list[tuple[str, str, int]]:
        """Language, words and size of the phrases that start at some places."""
        spans = zip(self.chunk[starts].tolist(), self.word_starts[starts].tolist(), self.word_ends[starts + size - 1].tolist())
        return [(self.langs[chunk], self.data[a:b].decode(), size) for chunk, a, b in spans]


class PhraseSums:
    """Frequencies of phrases, each of which is written out once."""

    def __init__(self) -> None:
        self.keys = np.empty(0, "u8")
        self.sums = np.empty((2, 0), "i8")  # frequency, and place in written
        self.written: list[tuple[str, str, int]] = []

    def add(self, found: ChunkPhrases, wanted: Callable[[np.ndarray], np.ndarray]) -> None:
        """Add the phrases whose keys ``wanted`` picks from sorted, distinct ones."""
        for size, keys, n, starts in found.distinct():
            picked = wanted(keys)
            keys, n, starts = keys[picked], n[picked], starts[picked]
            at, hit = find_sorted(self.keys, keys)
            self.sums[0, at[hit]] += n[hit]
            new = ~hit
            places = len(self.written) + np.arange(np.count_nonzero(new))
            self.written += found.write(starts[new], size)
            self.keys = np.insert(self.keys, at[new], keys[new])
            self.sums = np.insert(self.sums, at[new], [n[new], places], axis=1)

    def rows(self) -> list[tuple]:
        """Rows of PHRASES."""
        n = self.sums[0, np.argsort(self.sums[1])].tolist()
        return [(*phrase, count) for phrase, count in zip(self.written, n)]


def write_phrases(stored: DataFrame, least: int) -> DataFrame:
    """Rows of PHRASES for stored chunks with ``part``: all phrases with at least ``least`` occurrences, and numbers of words.

    A phrase has its whole count and comes from one part only, though more than
    once if several tasks read that part. The numbers of words are to be added up.
    """
    spark = stored.sparkSession
    rows = stored.select(F.concat_ws("\n", "n", "kept", "chunk", "lang").alias("text"), "part")
    starts = stored.agg(F.sum("kept")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), LONGEST * starts // HELD)

    counts = lambda texts: ChunkPhrases(texts).counts()
    often, _ = count_ranges(rows, counts, even_bounds(ranges), scratch_path(spark, "phrases"), least, "part")
    writers = often.parts()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, sums = ["lang", "phrase", "size", "n"], PhraseSums()

        def hand_on() -> pd.DataFrame:
            sums.sums[0] = often.find(sums.keys)[1]
            return pd.DataFrame(sums.rows(), columns=columns)

        def written_by(part: int) -> Callable[[np.ndarray], np.ndarray]:
            def wanted(keys: np.ndarray) -> np.ndarray:
                place, writer = writers.find(keys)
                return (place >= 0) & (writer == part)

            return wanted

        for part, texts in parted_chunks(frames):
            found = ChunkPhrases(texts)
            yield pd.DataFrame(found.totals(), columns=columns)
            sums.add(found, written_by(part))
            if len(sums.written) >= WRITTEN:
                yield hand_on()
                sums = PhraseSums()
        yield hand_on()

    return rows.mapInPandas(write, PHRASES)


def frequent_phrases(docs: DataFrame, least: int = 30) -> DataFrame:
    """Phrases of 1 to LONGEST words that occur at least ``least`` times in a language: rows of PHRASES.

    An empty phrase holds the language's number of words. Phrases end at marks
    (``.,;:!?`` and line breaks); A-Z are lower-cased; a null language is "und".
    """
    stored = stage(phrase_dictionary(docs).withColumn("part", F.spark_partition_id()), "chunks")
    written = write_phrases(stored, least).groupBy("lang", "phrase", "size")
    return stage(written.agg(F.expr("if(size = 0, sum(n), max(n))").alias("n")), "frequent-phrases")


def exact(column: str) -> Column:
    """A whole number with room for products beyond 64 bits."""
    return F.col(column).cast("decimal(20,0)")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to LONGEST words per language whose words stand together more than apart.

    Cut after any word, a phrase with ``a`` occurrences whose parts have ``l`` and
    ``r`` scores ``floor(2000000 a / (l + r))``; its lowest score counts. Phrases
    below ``least`` occurrences are left out, as are those inside a longer one that
    has at least ``covered`` percent of their occurrences. Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.
    ``docs`` has ``text`` and ``lang``; a null text is empty.
    """
    found = frequent_phrases(docs, least)
    parts = found.where("size between 1 and 3").select("lang", "phrase", "n")
    phrases = found.where("size > 1").withColumnRenamed("n", "a")

    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumns(
        {"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")}
    )
    halves = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = halves.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),"
        " s -> array_join(slice(split(phrase, ' '), s, m), ' '))))"
    )
    longer = phrases.where("size > 2").select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("around"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (exact("around") * 100 < exact("a") * covered)
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = found.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
