"""Scoring texts by an interpolated modified Kneser-Ney model of word triples.

Spark counts words, then pairs and triples of neighbouring words over all training texts.
A task first adds up what it sees and hands on sorted, packed runs; the next
stage merges the runs of one range of keys into sorted arrays in the shared
folder. Word ids are places in the sorted array of word hashes, a pair is one
number made of two ids, and a triple one made of the places of its two pairs.
Such numbers are no longer than they must be, and only their last 32 bits are
stored with each. Workers map the arrays into memory to look all of them up, so a
model needs no more memory than what is touched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lares.llm.arrays import Numbers, map_array, write_array
from lares.llm.hashing import hash_spans
from lares.session import scratch_path

# A text's end counts as a token; no UTF-8 text holds this byte.
END = b"\xff"

# Marks the white space between words.
WHITE = bytes(b in b" \t\n\v\f\r" for b in range(256))

# Characters of text that a worker takes at a time, and distinct keys it adds up before handing on.
CHUNK = 4_000_000
HELD = 4_000_000

# Ids in one stored table of followers and predecessors.
TABLE_IDS = 1 << 20

# An odd factor that spreads numbers evenly, and the one that undoes it.
SPREAD = 0x9E3779B97F4A7C15
GATHER = np.uint64(pow(SPREAD, -1, 2**64))
SPREAD = np.uint64(SPREAD)

# Bits that are stored with each key.
LOW_BITS = 32

STORED = ["range", "size", "total", "n1", "n2", "n3", "n4"]


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z lower-cased and of each text's end, and each text's number of them."""
    parts = [b"", *((text or "").encode("utf-8", "replace").lower() for text in texts), b""]
    data = (b" " + END + b" ").join(parts)[len(END) + 1 :]
    white = np.frombuffer(data.translate(WHITE), "u1")
    edges = np.flatnonzero(white[1:] != white[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    last = np.flatnonzero(np.frombuffer(data, "u1")[starts] == END[0])
    return hash_spans(data, starts, ends), np.diff(last, prepend=-1)


def merge(keys: np.ndarray, counts: np.ndarray, *parts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, the sums of their counts and, if ``parts`` are given, the least part of each key."""
    if not len(keys):
        return keys, counts, *parts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first), *(np.minimum.reduceat(part[order], first) for part in parts)


def pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys as steps and counts, by byte place, so that they compress well."""
    steps = np.diff(keys, prepend=keys.dtype.type(0)).view("u1").reshape(-1, keys.itemsize).T
    return zstandard.compress(steps.tobytes() + counts.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), 1)


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(zstandard.decompress(data), "u1")
    n = len(raw) // 12
    keys = np.cumsum(np.ascontiguousarray(raw[: 8 * n].reshape(8, n).T).view("<u8").ravel(), dtype="u8")
    return keys, np.ascontiguousarray(raw[8 * n :].reshape(4, n).T).view("<u4").ravel().astype("i8")


def chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """Texts in groups of about CHUNK characters."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= CHUNK:
            yield group
            group, size = [], 0
    if group:
        yield group


def parted_chunks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[int, list[str | None]]]:
    """Texts of frames with ``text`` and ``part`` in groups of about CHUNK characters, each of one part."""
    for frame in frames:
        for part, texts in frame.groupby("part", sort=False)["text"]:
            for group in chunks(texts.tolist()):
                yield part, group


@dataclass(frozen=True)
class Couples:
    """Two whole numbers below ``2 ** bits`` as one below ``4 ** bits``, spread evenly."""

    bits: int

    @classmethod
    def below(cls, limit: int) -> Couples:
        """For numbers below ``limit``."""
        bits = max(int(limit - 1).bit_length(), 1)
        if bits > 32:
            raise ValueError(f"{limit} distinct words or pairs are too many; 2 ** 32 are the most")
        return cls(bits)

    def join(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        both = first.astype("u8") << np.uint64(self.bits) | second.astype("u8")
        return both * SPREAD & np.uint64(4**self.bits - 1)

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        both = keys * GATHER & np.uint64(4**self.bits - 1)
        return (both >> np.uint64(self.bits)).astype("i8"), (both & np.uint64(2**self.bits - 1)).astype("i8")

    def bounds(self, ranges: int) -> np.ndarray:
        return even_bounds(ranges, 2 * self.bits)


class SortedKeys:
    """Sorted distinct keys of a range that starts at ``base``.

    Keys that share all but their last 32 bits form a page. If a range has fewer
    pages than keys, it stores where pages end and the last bits of each key, else whole keys.
    """

    def __init__(self, uri: str, base: int, pages: int, size: int):
        self.base, self.size = np.uint64(base), size
        self.ends = None
        if pages <= size:
            stored = map_array(uri, "<u4")
            self.ends, self.keys = stored[:pages], stored[pages:]
        else:
            self.keys = map_array(uri, "<u8")

    @staticmethod
    def write(uri: str, base: int, pages: int, keys: np.ndarray) -> None:
        if pages <= len(keys):
            inside = keys - np.uint64(base)
            ends = np.cumsum(np.bincount((inside >> np.uint64(LOW_BITS)).astype("i8"), minlength=pages))
            keys = np.concatenate([ends.astype("<u4"), inside.astype("<u4")])
        write_array(uri, keys)

    def all(self) -> np.ndarray:
        if self.ends is None:
            return self.keys
        pages = np.repeat(np.arange(len(self.ends), dtype="u8"), np.diff(self.ends, prepend=np.uint32(0)))
        return (pages << np.uint64(LOW_BITS) | self.keys) + self.base

    def find(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted keys of this range: a place each, and whether the key is there."""
        if not self.size:
            return np.zeros(len(asked), "i8"), np.zeros(len(asked), bool)
        if self.ends is None:
            at = np.minimum(np.searchsorted(self.keys, asked), self.size - 1)
            return at, self.keys[at] == asked
        asked = asked - self.base
        page, low = (asked >> np.uint64(LOW_BITS)).astype("i8"), asked.astype("u4")
        end = self.ends[page].astype("i8")
        at = np.where(page > 0, self.ends[page - 1], 0).astype("i8")
        left = end - at
        while left.any():  # halve all searches at once
            half = left >> 1
            below = (left > 0) & (self.keys[np.minimum(at + half, self.size - 1)] < low)
            at += np.where(below, half + 1, 0)
            left = np.where(below, left - half - 1, half)
        hit = at < end
        at = np.minimum(at, self.size - 1)
        return at, hit & (self.keys[at] == low)


@dataclass
class Ranges:
    """Sorted keys in files, one per range, with counts of the same order."""

    root: str
    bounds: np.ndarray  # first key of each range but the first
    sizes: np.ndarray
    totals: np.ndarray  # sums of counts
    stored: str = "counts"
    held: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"held": {}}

    def keys(self, k: int) -> SortedKeys:
        return SortedKeys(f"{self.root}/keys-{k}", *range_pages(self.bounds, k), int(self.sizes[k]))

    def counts(self, k: int) -> Numbers:
        return Numbers(f"{self.root}/{self.stored}-{k}", int(self.sizes[k]))

    def parts(self) -> Ranges:
        """The same keys with the part stored for each in place of its count."""
        return replace(self, stored="parts", held={})

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each wanted key among all keys, or -1, and its count, or 0."""
        order = np.argsort(wanted)
        asked = wanted[order]
        edges = np.concatenate([[0], np.searchsorted(asked, self.bounds), [len(asked)]])
        place, value = np.full(len(wanted), -1), np.zeros(len(wanted), "i8")
        before = np.concatenate([[0], np.cumsum(self.sizes)])
        for k in np.flatnonzero(np.diff(edges)).tolist():
            if k not in self.held:
                self.held[k] = self.keys(k), self.counts(k)
            keys, counts = self.held[k]
            part = slice(edges[k], edges[k + 1])
            at, hit = keys.find(asked[part])
            at, rows = at[hit], order[part][hit]
            place[rows] = before[k] + at
            value[rows] = counts[at]
        return place, value


def range_pages(bounds: np.ndarray, k: int) -> tuple[int, int]:
    """First key of a range and how many pages of keys it spans; the last range may span any number."""
    first = int(bounds[k - 1]) if k else 0
    end = int(bounds[k]) if k < len(bounds) else first + (int(bounds[0]) if len(bounds) else 2**64)
    return first, (end - first + 1 >> LOW_BITS) + 1


def count_ranges(
    docs: DataFrame, keys_of: Callable, bounds: np.ndarray, root: str, least: int = 1, part: str | None = None
) -> tuple[Ranges, np.ndarray]:
    """Count what ``keys_of(texts)`` gives over all texts and store it by ranges of keys.

    ``keys_of`` returns keys and counts, ``bounds`` come from ``even_bounds``. Keys counted fewer than ``least`` times
    are not stored. Also returns how many stored keys have counts 1, 2, 3 and 4. ``part`` names a column of whole
    numbers, the same for many texts in a row; the least part in which a key occurs is then stored with it.
    """

    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, current = [], 0, None

        def hand_on() -> pd.DataFrame:
            keys, counts = merge(*(np.concatenate(side) for side in zip(*held)))
            edges = np.concatenate([[0], np.searchsorted(keys, bounds), [len(keys)]])
            rows = [
                (k, current, pack(keys[edges[k] : edges[k + 1]], counts[edges[k] : edges[k + 1]]))
                for k in np.flatnonzero(np.diff(edges))
            ]
            return pd.DataFrame(rows, columns=["range", "part", "data"])

        for number, texts in parted_chunks(frames):
            if held and number != current:
                yield hand_on()
                held, size = [], 0
            current = number
            held.append(merge(*keys_of(texts)))
            size += len(held[-1][0])
            if size >= HELD:
                yield hand_on()
                held, size = [], 0
        if held:
            yield hand_on()

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, held = None, []

        def store() -> pd.DataFrame:
            merged = merge(*(np.concatenate(side) for side in zip(*held)))
            keys, counts, *parts = (side[merged[1] >= least] for side in merged)
            SortedKeys.write(f"{root}/keys-{current}", *range_pages(bounds, current), keys)
            Numbers.write(f"{root}/counts-{current}", counts)
            if part:
                Numbers.write(f"{root}/parts-{current}", *parts)
            seen = np.bincount(np.minimum(counts, 5), minlength=5)
            return pd.DataFrame([(current, len(keys), int(counts.sum()), *seen[1:5])], columns=STORED)

        for frame in frames:
            for number, owner, data in zip(frame["range"], frame["part"], frame["data"]):
                if number != current:
                    if held:
                        yield store()
                    current, held = number, []
                keys, counts = unpack(data)
                held.append((keys, counts, np.full(len(keys), owner, "i4")) if part else (keys, counts))
                if len(held) >= 16:
                    held = [merge(*(np.concatenate(side) for side in zip(*held)))]
        if held:
            yield store()

    texts = docs.select("text", (F.col(part) if part else F.lit(0)).alias("part"))
    runs = texts.mapInPandas(split, "range int, part int, data binary")
    dealt = runs.repartition(len(bounds) + 1, "range").sortWithinPartitions("range")
    stored = dealt.mapInPandas(join, ", ".join(f"{name} long" for name in STORED)).toPandas()
    sizes, totals = np.zeros((2, len(bounds) + 1), "i8")
    sizes[stored["range"]], totals[stored["range"]] = stored["size"], stored["total"]
    for k in np.flatnonzero(sizes == 0):
        write_array(f"{root}/keys-{k}", np.empty(0, "<u8"))
        write_array(f"{root}/counts-{k}", np.empty(0, "u1"))
        if part:
            write_array(f"{root}/parts-{k}", np.empty(0, "u1"))
    return Ranges(root, bounds, sizes, totals), stored[["n1", "n2", "n3", "n4"]].sum().to_numpy()


def word_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(words_of(texts)[0], return_counts=True)


def even_bounds(ranges: int, bits: int = 64) -> np.ndarray:
    """Keys that cut all numbers of so many bits into equal ranges."""
    return np.array([k * 2**bits // ranges for k in range(1, ranges)], "<u8")


class Vocabulary:
    """Ids and counts of words."""

    def __init__(self, words: Ranges):
        self.words = words
        self.size = int(words.sizes.sum())
        self.couples = Couples.below(self.size + 2)

    def ids(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids and counts of all words of the texts, one text after the other, and each text's number of words.

        ``size`` stands for a text's begin and ``size + 1`` for unknown words.
        """
        hashes, lengths = words_of(texts)
        distinct, back = np.unique(hashes, return_inverse=True)
        place, count = self.words.find(distinct)
        place[place < 0] = self.size + 1
        return place[back], count[back], lengths

    def pairs(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each word's id joined to that of the word before it, or of the text's begin."""
        before = np.concatenate([[self.size], ids[:-1]])
        before[np.cumsum(lengths)[:-1]] = self.size
        return self.couples.join(before, ids)


@dataclass
class Tables:
    """Stored rows of whole numbers, one per id."""

    root: str
    size: int
    width: int
    held: dict = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"held": {}}

    def rows(self, ids: np.ndarray) -> np.ndarray:
        """Rows of ids; zeros for those outside of 0 to size."""
        found = np.zeros((len(ids), self.width), "i8")
        block = np.where((ids >= 0) & (ids < self.size), ids // TABLE_IDS, -1)
        for k in np.unique(block[block >= 0]).tolist():
            if k not in self.held:
                self.held[k] = Numbers(f"{self.root}/table-{k}", self.rows_in(k) * self.width)
            here = np.flatnonzero(block == k)
            first = (ids[here] - k * TABLE_IDS) * self.width
            for column in range(self.width):
                found[here, column] = self.held[k][first + column]
        return found

    def rows_in(self, k: int) -> int:
        return min(self.size - k * TABLE_IDS, TABLE_IDS)


def add_tables(spark: SparkSession, ranges: int, columns_of: Callable, tables: Tables) -> np.ndarray:
    """Add up and store what ``columns_of(range)`` gives: per column, distinct sorted ids and their numbers.

    Returns how many ids have 1, 2, 3 and 4 in the last column, and 3 or more.
    """
    width, root = tables.width, tables.root

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number in (int(k) for frame in frames for k in frame["id"]):
            for column, (found, n) in enumerate(columns_of(number)):
                edges = np.flatnonzero(np.diff(found // TABLE_IDS, prepend=-1, append=-1)) if len(found) else []
                rows = [
                    (int(found[a]) // TABLE_IDS, column, pack(found[a:b].astype("<u8"), n[a:b]))
                    for a, b in zip(edges[:-1], edges[1:])
                ]
                yield pd.DataFrame(rows, columns=["block", "column", "data"])

    def store(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, table = None, None

        def finish() -> pd.DataFrame:
            Numbers.write(f"{root}/table-{current}", table.ravel())
            kinds = np.bincount(np.minimum(table[:, -1], 5), minlength=6)
            return pd.DataFrame([(current, *kinds[1:5], kinds[3:].sum())], columns=["block", "p1", "p2", "p3", "p4", "more"])

        for frame in frames:
            for block, column, data in zip(frame["block"], frame["column"], frame["data"]):
                if block != current:
                    if table is not None:
                        yield finish()
                    current, table = block, np.zeros((tables.rows_in(block), width), "i8")
                ids, n = unpack(data)
                table[ids.astype("i8") - block * TABLE_IDS, column] += n
        if table is not None:
            yield finish()

    parts = spark.range(0, ranges, 1, ranges).mapInPandas(add_up, "block int, column int, data binary")
    blocks = -(-tables.size // TABLE_IDS)
    dealt = parts.repartition(max(blocks, 1), "block").sortWithinPartitions("block")
    kinds = dealt.mapInPandas(store, "block long, p1 long, p2 long, p3 long, p4 long, more long").toPandas()
    for k in set(range(blocks)) - set(kinds.pop("block")):
        Numbers.write(f"{root}/table-{k}", np.zeros(tables.rows_in(k) * width, "i8"))
    return kinds.sum().to_numpy()


def by_count(ids: np.ndarray, counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """How often each id comes with a count of 1, of 2 and of more."""
    return [np.unique(ids[some], return_counts=True) for some in (counts == 1, counts == 2, counts > 2)]


def discounts(seen: np.ndarray) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and 3 or more, from how many keys have counts 1 to 4."""
    n1, n2, n3, n4 = (max(float(n), 1e-9) for n in seen[:4])
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 0.9, 1.8, 2.7])


def taken_off(followers: np.ndarray, off: np.ndarray) -> np.ndarray:
    """All that is taken off the followers of each row. A matrix product would start threads of its own."""
    return sum(followers[:, k] * off[k + 1] for k in range(3))


def triple_keys(couples: Couples, places: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the texts that end a triple of known pairs, and the triples' keys.

    ``places`` are those of the pairs that end at each word, or -1.
    """
    before = np.concatenate([[-1], places[:-1]])
    before[np.cumsum(lengths)[:-1]] = -1
    at = np.flatnonzero((before >= 0) & (places >= 0))
    return at, couples.join(before[at], places[at])


@dataclass
class TripleModel:
    """A fitted model: stored counts of words, pairs and triples, and the discounts.

    Below the triples, a pair counts by its kinds of predecessors, and at a
    text's begin, which has none, by its occurrences.
    """

    vocabulary: Vocabulary
    pairs: Ranges
    of_pairs: Couples  # makes the triples' keys
    triples: Ranges
    around_words: Tables  # followers by count of the pair: 1, 2, more; sum of those counts; kinds of predecessors
    around_pairs: Tables  # followers by count of the triple: 1, 2, more; kinds of predecessors
    off_triples: np.ndarray
    off_pairs: np.ndarray
    off_words: np.ndarray
    spare: float  # all that is taken off words' numbers of predecessors

    def chances(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Chance of each word after the two before it, for the ids of texts in a row."""
        words = self.vocabulary
        distinct, back = np.unique(words.pairs(ids, lengths), return_inverse=True)
        place, together = self.pairs.find(distinct)
        before, after = words.couples.split(distinct)
        preceding = self.around_words.rows(after)[:, 4].astype("f8")
        lower = np.maximum(preceding - self.off_words[np.minimum(preceding, 3).astype(int)], 0)
        lower = (lower + self.spare / (words.size + 1)) / max(1, int(self.pairs.sizes.sum()))

        beside = self.around_pairs.rows(place)
        kinds = np.where(before == words.size, together, beside[:, 3])
        context = self.around_words.rows(before)
        total = np.maximum(context[:, 3].astype("f8"), 1)
        own = np.maximum(kinds - self.off_pairs[np.minimum(kinds, 3)], 0) / total
        middle = np.where(context[:, 3] > 0, own + taken_off(context, self.off_pairs) / total * lower, lower)

        # The word before ends the pair that is the context here; followers add up to its count.
        found = middle[back]
        inside = np.ones(len(ids), bool)
        inside[np.cumsum(lengths) - lengths] = False
        inside = np.flatnonzero(inside)
        inside = inside[place[back[inside - 1]] >= 0]
        pair = back[inside - 1]
        seen = np.zeros(len(ids), "i8")
        at, keys = triple_keys(self.of_pairs, place[back], lengths)
        keys, same = np.unique(keys, return_inverse=True)
        seen[at] = self.triples.find(keys)[1][same]
        seen = seen[inside]
        own = np.maximum(seen - self.off_triples[np.minimum(seen, 3)], 0)
        rest = taken_off(beside, self.off_triples)[pair]
        found[inside] = (own + rest * found[inside]) / together[pair]
        return found

    def score(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """Per text: n_tokens, n_known, base_score and score, the last two in log10."""
        words = self.vocabulary
        ids, counts, lengths = words.ids(texts)
        starts = np.cumsum(lengths) - lengths
        base = np.log10((counts + 0.5) / (int(words.words.totals.sum()) + 0.5 * (words.size + 1)))
        return {
            "n_tokens": lengths,
            "n_known": np.add.reduceat((counts > 0).astype("i8"), starts),
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(np.log10(self.chances(ids, lengths)), starts),
        }


def fit_triples(docs: DataFrame) -> TripleModel:
    """Count all whole texts of ``docs`` (null texts count as empty) and store the model in the shared folder.

    Raises an error beyond 2 ** 32 distinct pairs.
    """
    spark = docs.sparkSession
    root = scratch_path(spark, "triple-model")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    words, _ = count_ranges(docs, word_counts, even_bounds(parts), f"{root}/words")
    vocabulary = Vocabulary(words)

    def pair_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        ids, _, lengths = vocabulary.ids(texts)
        return np.unique(vocabulary.pairs(ids, lengths), return_counts=True)

    if not vocabulary.size:
        none = Ranges(words.root, words.bounds, words.sizes, words.totals)
        off = np.zeros(4)
        return TripleModel(vocabulary, none, vocabulary.couples, none, Tables(root, 0, 5), Tables(root, 0, 4), off, off, off, 1.0)
    ranges = max(parts, int(words.totals.sum()) // HELD)
    pairs, _ = count_ranges(docs, pair_counts, vocabulary.couples.bounds(ranges), f"{root}/pairs")
    of_pairs = Couples.below(int(pairs.sizes.sum()))

    def triple_counts(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        ids, _, lengths = vocabulary.ids(texts)
        distinct, back = np.unique(vocabulary.pairs(ids, lengths), return_inverse=True)
        return np.unique(triple_keys(of_pairs, pairs.find(distinct)[0][back], lengths)[1], return_counts=True)

    triples, seen = count_ranges(docs, triple_counts, of_pairs.bounds(ranges), f"{root}/triples")
    around_pairs = Tables(f"{root}/around-pairs", int(pairs.sizes.sum()), 4)
    around_words = Tables(f"{root}/around-words", vocabulary.size + 1, 5)

    def beside_pairs(number: int) -> list[tuple[np.ndarray, np.ndarray]]:
        before, after = of_pairs.split(triples.keys(number).all())
        return [*by_count(before, triples.counts(number).all()), np.unique(after, return_counts=True)]

    def beside_words(number: int) -> list[tuple[np.ndarray, np.ndarray]]:
        before, after = vocabulary.couples.split(pairs.keys(number).all())
        kinds = around_pairs.rows(int(pairs.sizes[:number].sum()) + np.arange(len(before)))[:, 3]
        kinds = np.where(before == vocabulary.size, pairs.counts(number).all(), kinds)
        return [*by_count(before, kinds), merge(before, kinds), np.unique(after, return_counts=True)]

    pair_kinds = add_tables(spark, len(triples.sizes), beside_pairs, around_pairs)
    word_kinds = add_tables(spark, len(pairs.sizes), beside_words, around_words)
    off = discounts(word_kinds)
    spare = float(off[1:] @ word_kinds[[0, 1, 4]])
    return TripleModel(
        vocabulary,
        pairs,
        of_pairs,
        triples,
        around_words,
        around_pairs,
        discounts(seen),
        discounts(pair_kinds),
        off,
        spare,
    )


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Fit on the rows that are not ``held_out`` and score every row of ``docs`` (doc_id, text).

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and
    score: the model's log10 probability of the whole text, its end included.
    ``base_score`` is that of smoothed word frequencies. Perplexity is
    ``10 ** (-score / n_tokens)``. A null in ``held_out`` counts as false; a null
    or empty text consists of its end.
    """
    marked = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = fit_triples(marked.where("not held_out"))
    tokens = int(model.vocabulary.words.totals.sum())

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            at = 0
            for texts in chunks(frame["text"].tolist()):
                rows = frame.iloc[at : at + len(texts)]
                at += len(texts)
                yield pd.DataFrame(
                    {"doc_id": rows["doc_id"].array, "held_out": rows["held_out"].array, "train_tokens": tokens}
                    | model.score(texts)
                )[SCORED]

    return marked.mapInPandas(score, ", ".join(map(" ".join, SCORE_TYPES.items())))


SCORE_TYPES = {
    "doc_id": "long",
    "held_out": "boolean",
    "n_tokens": "long",
    "n_known": "long",
    "train_tokens": "long",
    "base_score": "double",
    "score": "double",
}
SCORED = list(SCORE_TYPES)
