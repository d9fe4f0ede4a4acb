"""Token ids in Parquet files that can be read in part.

One row per document, ascending by ``doc_id``: its ids as a list column, its
number of ids and its place among its file's ids. The list column is dictionary
encoded (ids of a vocabulary repeat), the others are delta encoded; row groups
and pages are kept small and carry page indexes, so a reader that wants the
lengths, or the ids of a few documents, reads only those pages.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lares.llm.tokens import ID_BYTES, encoder, few_rows

END_ID = 0

LAYOUT = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("first", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
    ]
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    row_group_bytes: int = 32 << 20,
    page_rows: int = 1000,
) -> None:
    """Encode every whole text and write the ids to a new folder ``path``.

    Each document is its text's ids and then id 0; a null text has only that.
    Documents with the same doc_id stay separate, in any order. Files hold
    ranges of doc_id, and ``shard`` numbers them in that order.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        end = END_ID.to_bytes(ID_BYTES, "little")
        for batch in few_rows(batches):
            ids = [i + end for i in encoder(tokenizer).encode(batch.column(1).to_pylist())]
            sizes = np.array([len(i) // ID_BYTES for i in ids], "int64")
            ends = np.cumsum(sizes)
            flat = pa.array(np.frombuffer(b"".join(ids), "<u4").astype("int32"))
            offsets = pa.array(np.concatenate([[0], ends]).astype("int32"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.full(len(ids), shard, "int32")),
                    pa.array(first + ends - sizes),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(offsets, flat),
                ],
                names=LAYOUT.names,
            )
            first += int(sizes.sum())

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, LAYOUT).write.options(
        **{
            "compression": "zstd",
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": "true",
            "parquet.dictionary.page.size": str(1 << 20),
            "parquet.block.size": str(row_group_bytes),
            "parquet.page.row.count.limit": str(page_rows),
        }
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before a document. It comes from
    the files' totals, one row per file.
    """
    stored = spark.read.schema(LAYOUT).parquet(path)
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        stored.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .select("shard", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    )
    return stored.join(F.broadcast(shifts), "shard").select(
        "doc_id", (F.col("shift") + F.col("first")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(stored: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit numbers."""
    schema = T.StructType(
        [f for f in stored.schema.fields if f.name != "ids"] + [T.StructField("ids_crc32", T.LongType())]
    )

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.schema.get_field_index("ids"))
            flat, offsets = ids.values.to_numpy().astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            kept = [batch.column(batch.schema.get_field_index(n)) for n in schema.names[:-1]]
            yield pa.RecordBatch.from_arrays(kept + [pa.array(sums, pa.int64())], names=schema.names)

    return stored.mapInArrow(check, schema)
