"""Near-duplicate texts by SimHash, with pigeonring filtering of candidate pairs.

A fingerprint has 64 bits, one for each bit that is set in most hashes of the
text's word shingles. Two fingerprints are linked when at most ``SEGMENTS - 1``
bits differ. Cut into a ring of ``SEGMENTS`` parts, such a pair has a part from
which on the differences add up slowly: none in that part, and after ``l`` parts
no more than ``l`` times the average allowed per part. Pairs are looked up by
the first two parts of such a chain (equal, and at most one bit apart), the rest
of the chain is checked on what is found, and only then all 64 bits.

Equal fingerprints are merged first. Fingerprints that share a key give links
that connect them, not all pairs; keys with very many are dealt out in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lares.llm.components import connected_components
from lares.llm.rows import FILE, ROW, attach, read_from_files, with_places
from lares.llm.staging import stage

SEED = 42
BITS = 64
SEGMENTS = 5
MAX_DISTANCE = SEGMENTS - 1

# First bit of each part, and the end.
EDGES = [0, 13, 26, 39, 52, 64]

# Fingerprints under one key that a task compares at a time.
BLOCK = 2048


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """XXH64 of each run of ``size`` words, repeats included; of all words if they are fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # lower-cases A-Z only
    if not words:
        return np.empty(0, "<u8")
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends, at = [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    starts = [0] + [end + 1 for end in ends[:-1]]
    last = ends[size - 1 :] or ends[-1:]
    return np.array([digest(line[a:b], SEED) for a, b in zip(starts, last)], "<u8")


def fingerprint(text: str | None, size: int) -> int:
    """The text's SimHash; zero for a text without words."""
    hashes = shingle_hashes(text, size)
    if not len(hashes):
        return 0
    counts = np.zeros(BITS, "int64")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view("u1").reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype="int64")
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 4) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a signed long) of every whole text."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, size) for t in batch.column(1).to_pylist()], "<u8").view("<i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, "doc_id long, fingerprint long")


def _part(prints: np.ndarray, k: int) -> np.ndarray:
    low, high = EDGES[k % SEGMENTS], EDGES[k % SEGMENTS + 1]
    return prints >> np.uint64(low) & np.uint64((1 << (high - low)) - 1)


def chain_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lookup keys, the row of the fingerprint each belongs to, and whether it is a probe.

    The plain keys hold two neighbouring parts. A probe has one bit of the second
    part set that the fingerprint lacks; of two fingerprints that differ in that
    bit, one has it, so its plain key meets the other's probe.
    """
    keys, rows, probes = [], [], []
    every = np.arange(len(prints))
    for k in range(SEGMENTS):
        first, second = _part(prints, k), _part(prints, k + 1)
        plain = (np.uint64(k) << np.uint64(26)) | (first << np.uint64(13)) | second
        keys.append(plain)
        rows.append(every)
        probes.append(np.zeros(len(prints), bool))
        end = (k + 1) % SEGMENTS
        for bit in range(EDGES[end + 1] - EDGES[end]):
            flip = np.uint64(1 << bit)
            lacks = np.flatnonzero(second & flip == 0)
            keys.append(plain[lacks] | flip)
            rows.append(lacks)
            probes.append(np.ones(len(lacks), bool))
    return np.concatenate(keys), np.concatenate(rows), np.concatenate(probes)


def linked(a: np.ndarray, b: np.ndarray, start: int) -> np.ndarray:
    """Whether pairs pass the chain that begins at part ``start`` and then the full distance."""
    differ = a ^ b
    total = np.zeros(differ.shape, "u1")
    passed = np.ones(differ.shape, bool)
    for length in range(1, SEGMENTS + 1):
        total = total + np.bitwise_count(_part(differ, start + length - 1))
        passed &= total <= length * MAX_DISTANCE // SEGMENTS
    return passed


def connect(prints: np.ndarray, probe: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints under one key as all its pairs would."""
    own = prints[~probe]
    meets = linked(own[:, None], own[None, :], start)
    group = np.full(len(own), -1)
    a, b = [], []
    for k in range(len(own)):
        if group[k] >= 0:
            continue
        group[k], front = k, np.array([k])
        while len(front):
            near = meets[front] & (group < 0)
            new = np.flatnonzero(near.any(0))
            a.append(own[front[near[:, new].argmax(0)]])
            b.append(own[new])
            group[new], front = k, new
    others = prints[probe]
    for at in range(0, len(others), BLOCK):
        part = others[at : at + BLOCK]
        row, column = np.nonzero(linked(part[:, None], own[None, :], start))
        first = np.unique(row * len(own) + group[column], return_index=True)[1]
        a.append(part[row[first]])
        b.append(own[column[first]])
    return np.concatenate(a), np.concatenate(b)


def run_links(keys: np.ndarray, prints: np.ndarray, probe: np.ndarray, short: int = 24) -> tuple[np.ndarray, np.ndarray]:
    """Links within the runs of equal keys; in a run, probes come last."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    brief = np.repeat(sizes <= short, sizes)
    part = (keys >> 60).astype(int)
    a, b = [np.empty(0, "<u8")], [np.empty(0, "<u8")]
    for shift in range(1, min(short, int(sizes.max(initial=1)))):
        near = np.flatnonzero((keys[:-shift] == keys[shift:]) & ~probe[:-shift] & brief[:-shift])
        for k in np.unique(part[near]):
            pair = near[part[near] == k]
            pair = pair[linked(prints[pair], prints[pair + shift], k)]
            a.append(prints[pair])
            b.append(prints[pair + shift])
    for k in np.flatnonzero(sizes > short):
        run = slice(starts[k], starts[k] + sizes[k])
        if not probe[run][0]:
            for side, found in zip((a, b), connect(prints[run], probe[run], part[starts[k]])):
                side.append(found)
    return np.concatenate(a), np.concatenate(b)


def _lookup_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column(0).to_numpy().view("<u8")
        keys, rows, probe = chain_keys(prints)
        yield pa.RecordBatch.from_arrays(
            [pa.array((keys << np.uint64(34)).view("<i8")), pa.array(prints[rows].view("<i8")), pa.array(probe)],
            names=["key", "fingerprint", "probe"],
        )


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process sorted rows run by run, holding back the last run until it is complete."""

    def links(columns: list[np.ndarray]) -> pa.RecordBatch:
        a, b = run_links(*columns)
        return pa.RecordBatch.from_arrays([pa.array(a.view("<i8")), pa.array(b.view("<i8"))], names=["a", "b"])

    held = [np.empty(0, "<i8"), np.empty(0, "<u8"), np.empty(0, bool)]
    for batch in batches:
        new = [batch.column(0).to_numpy(), batch.column(1).to_numpy().view("<u8"), batch.column(2).to_numpy(False)]
        rows = [np.concatenate(pair) for pair in zip(held, new)]
        if not len(rows[0]):
            continue
        last = int(np.searchsorted(rows[0], rows[0][-1]))
        if last:
            yield links([c[:last] for c in rows])
        held = [c[last:] for c in rows]
        if len(held[0]) > 8 * BLOCK:  # probes of a long run are done with, its own fingerprints stay
            yield links(held)
            held = [c[~held[2]] for c in held]
    if len(held[0]):
        yield links(held)


def deal_blocks(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Split keys with more than ``block`` fingerprints so that every pair still meets in one group."""
    crowded = stage(
        rows.where("not probe").groupBy("key").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1"),
        "crowded",
    )
    if crowded.isEmpty():
        return rows
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = rows.join(crowded, "key").select("*", own.alias("own"), other.alias("other"))
    place = lambda first, second: (F.col("key") + F.shiftleft(first, 17) + F.col(second)).alias("key")
    bases = pairs.where("not probe").select(place("own", "other"), "fingerprint", "probe")
    probes = pairs.select(place("other", "own"), "fingerprint", F.lit(True).alias("probe"))
    return rows.join(crowded, "key", "left_anti").union(bases).union(probes)


def fingerprint_links(prints: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs of distinct fingerprints that connect all that are linked; ``prints`` has one column."""
    rows = deal_blocks(prints.mapInArrow(_lookup_rows, "key long, fingerprint long, probe boolean"), block)
    return rows.repartition("key").sortWithinPartitions("key", "probe").mapInArrow(_run_rows, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most MAX_DISTANCE differing bits. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Rows with a null doc_id take
    part; a component of only such rows has a null id.
    """
    prints = stage(fingerprints(docs, size), "fingerprints")
    merged = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = connected_components(fingerprint_links(merged.select("fingerprint")))
    labelled = merged.join(grouped, merged["fingerprint"] == grouped["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    labelled = stage(labelled, "components")
    ids = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    ids = labelled.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, size: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, that of the smallest doc_id.

    Of rows that share this id one stays, whichever. Rows with a null doc_id all
    stay, since nothing tells them apart.
    """
    docs = read_from_files(docs)
    others = F.max(F.col("doc_id") != F.col("component_id")).alias("goes")
    kept = near_duplicates(docs, size).groupBy("doc_id").agg(others).where("not goes").select("doc_id")
    places = with_places(docs, "doc_id")
    first = places.join(kept, "doc_id").groupBy("doc_id").agg(F.min(F.struct(FILE, ROW)).alias("place")).select("place.*")
    chosen = first.union(places.where("doc_id is null").select(FILE, ROW))
    return attach(docs, chosen.withColumn("_kept", F.lit(1)), "_kept").select(docs.columns)
