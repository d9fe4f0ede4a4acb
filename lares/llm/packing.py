"""Best-fit packing of documents into training sequences by minimum bin slack.

A sequence is filled with the combination of available piece lengths that
leaves the least room, found by subset-sum dynamic programming over a bitset;
the combination is then taken out of what is available. Only the number of
pieces of each length matters for that, so the plan is made from a histogram
with one entry per length (at most ``capacity`` entries for any corpus), a
combination is taken as often as the counts allow, and Spark deals the pieces
to the places planned for their length.

Documents whose order matters, as that of a mix of sources, are packed in
windows of neighbours, so that the sequences follow the same order.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lares.llm.ranks import rank_within
from lares.llm.staging import stage
from lares.llm.tokens import ID_BYTES, encoder, few_rows

END_ID = 0

# Documents packed together where their order is kept; each window may end with a sequence that is not full.
WINDOW = 4096

PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False, order: str | None = None
) -> DataFrame:
    """Cut every document's ids into pieces of at most ``capacity``.

    A document is its text's ids and then id 0; only longer ones are cut, and
    only the last piece may be shorter. A null or empty text gives one piece
    with the end id. ``with_ids`` adds the ids themselves as ``array<int>``,
    ``order`` names a column of whole numbers to keep.
    """
    kept = [order] if order else []
    schema = T.StructType(
        PIECES.fields
        + [T.StructField("ids", T.ArrayType(T.IntegerType()))] * with_ids
        + [T.StructField(name, T.LongType()) for name in kept]
    )
    width = capacity * ID_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = END_ID.to_bytes(ID_BYTES, "little")
        for batch in few_rows(batches):
            rows = []
            doc_ids, texts, *places = (column.to_pylist() for column in batch.columns)
            for doc_id, ids, *place in zip(doc_ids, encode(texts), *places):
                ids += end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    row = (doc_id, k, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part))
                    rows.append((*row, *[np.frombuffer(part, "<u4").astype("int32")] * with_ids, *place))
            columns = list(zip(*rows)) or [()] * len(schema)
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.list_(pa.int32())] * with_ids
            kinds += [pa.int64()] * len(kept)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=schema.names
            )

    return docs.select("doc_id", "text", *kept).mapInArrow(cut, schema)


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Available lengths whose sum comes nearest to ``room`` without passing it."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        left = min(counts[length], room // length)
        copies = 1
        while left > 0:  # 1, 2, 4, ... copies reach every number of them
            take = min(copies, left)
            steps.append((length, take, reach))
            reach |= (reach << (length * take)) & mask
            left, copies = left - take, copies * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen += [length] * take
    return chosen


def slack_plan(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Places for all pieces: ranges of positions within a length and where they go.

    A row says that the pieces of ``length`` from position ``first`` on fill
    ``copies`` places in each of the next sequences from ``sequence`` on,
    beginning at ``offset``. The longest piece left opens each combination.
    """
    counts = dict(histogram)
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        chosen = Counter([longest] + fullest({k: n for k, n in counts.items() if n}, capacity - longest))
        counts[longest] += 1
        times = min(counts[k] // n for k, n in chosen.items())
        offset = 0
        for length, copies in chosen.items():
            rows.append((length, used[length], copies, sequence, offset))
            used[length] += copies * times
            counts[length] -= copies * times
            offset += length * copies
            if not counts[length]:
                del counts[length]
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "copies", "sequence", "offset"]).astype("int64")


def planned_places(histogram: dict[int, int], capacity: int) -> Callable:
    """Function that gives pieces of known length and position within it their sequence and offset."""
    plan = slack_plan(histogram, capacity).sort_values(["length", "first"], ignore_index=True)
    shift = 1 << 48  # positions within a length stay below
    keys = (plan["length"] * shift + plan["first"]).to_numpy() if len(plan) else np.empty(0, "int64")
    first, copies, sequence, offset = (plan[c].to_numpy() for c in ("first", "copies", "sequence", "offset"))

    def places(length: np.ndarray, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.searchsorted(keys, length * shift + position, side="right") - 1
        nth = position - first[row]
        return sequence[row] + nth // copies[row], offset[row] + nth % copies[row] * length

    return places


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces with doc_id, piece and length.

    Every piece gets one place, places do not overlap and fill a sequence from
    0 without gaps. An empty table gives an empty result.
    """
    counted = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()
    places = planned_places({r["length"]: r["n"] for r in counted}, capacity)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            position = frame.pop("_position").to_numpy()
            frame["sequence_id"], frame["offset"] = places(frame["length"].to_numpy(), position)
            yield frame

    schema = T.StructType(
        pieces.schema.fields + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    )
    ranked = rank_within(pieces, "length", ["doc_id", "piece"], "_position")
    return ranked.mapInPandas(place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents (doc_id, text) into sequences of at most ``capacity`` ids.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Repeated doc_ids are packed as separate documents; other columns are ignored.
    """
    return pack_pieces(stage(token_pieces(docs, tokenizer, capacity), "pieces"), capacity)


def stored_order(docs: DataFrame, name: str) -> DataFrame:
    """Add ``name``: places 0, 1, ... of the rows of a table read from files, as they were written.

    Spark reads files in an order of its own, so places come from the numbers
    in the files' names and the rows' places in their files.
    """
    file = F.col("_metadata.file_name").alias("_file")
    sizes = {r["_file"]: r["n"] for r in docs.groupBy(file).agg(F.count("*").alias("n")).collect()}
    numbers = lambda name: [int(x) if x.isdecimal() else x for x in re.split("([0-9]+)", name)]
    begins, at = [], 0
    for part in sorted(sizes, key=numbers):
        begins.append((part, at))
        at += sizes[part]
    begins = F.broadcast(docs.sparkSession.createDataFrame(begins, "_file string, _begin long"))
    placed = docs.select("*", file, F.col("_metadata.row_index").alias("_row")).join(begins, "_file")
    return placed.select(*docs.columns, (F.col("_begin") + F.col("_row")).alias(name))


def pack_in_order(docs: DataFrame, tokenizer: str, capacity: int = 2048, window: int = WINDOW) -> DataFrame:
    """Pack all documents of a table read from files so that the sequences follow the order of its rows.

    The result is that of ``pack_documents``. Each ``window`` neighbouring
    documents are packed together: pieces of one length are dealt and sequences
    numbered in the order of the rows, so any first part of the sequences holds
    the documents of the same part of the table, to within one window.
    """
    pieces = token_pieces(stored_order(docs, "_place"), tokenizer, capacity, order="_place")
    schema = T.StructType(
        [*PIECES.fields, *(T.StructField(c, T.LongType()) for c in ("_window", "sequence_id", "offset"))]
    )

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["_place", "piece"], ignore_index=True)
        length, alike = frame["length"].to_numpy(), frame.groupby("length")
        sequence, frame["offset"] = planned_places(alike.size().to_dict(), capacity)(length, alike.cumcount().to_numpy())
        middle = np.bincount(sequence, length * np.arange(len(frame))) / np.bincount(sequence, length)
        frame["sequence_id"] = np.argsort(np.argsort(middle, kind="stable"))[sequence]
        return frame[schema.names]

    windows = pieces.withColumn("_window", F.floor(F.col("_place") / window)).groupBy("_window")
    packed = stage(windows.applyInPandas(pack, schema), "packed-windows")
    sizes = packed.groupBy("_window").agg(F.max("sequence_id") + 1).collect()
    begins, at = [], 0
    for number, size in sorted(sizes):
        begins.append((number, at))
        at += size
    begins = F.broadcast(docs.sparkSession.createDataFrame(begins, "_window long, _begin long"))
    sequence = (F.col("_begin") + F.col("sequence_id")).alias("sequence_id")
    return packed.join(begins, "_window").select(*PIECES.names, sequence, "offset")


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids and the doc_ids in order.

    A group holds at most ``capacity`` ids.
    """
    pieces = stage(token_pieces(docs, tokenizer, capacity, with_ids=True), "pieces")
    placed = pack_pieces(pieces, capacity).groupBy("sequence_id")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return placed.agg(ordered.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids")
    )
