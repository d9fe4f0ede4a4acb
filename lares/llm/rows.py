"""Values for the rows of a stored table, brought to the rows instead of moving these.

A join would shuffle whole texts. Here only the values move: they are stored as
one array per file of the table, and each task looks up those of the files it
reads. A row is known by its file and its place in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lares.llm.arrays import map_array, write_array
from lares.llm.staging import stage
from lares.session import scratch_path

FILE, ROW = "_in_file", "_at_row"


def read_from_files(docs: DataFrame) -> DataFrame:
    """``docs`` itself if its rows have places in files, else a stored copy."""
    try:
        docs.select("_metadata.row_index").schema
        return docs
    except AnalysisException:
        return stage(docs, "rows")


def with_places(docs: DataFrame, *columns: str) -> DataFrame:
    """Columns of a table read from files, with each row's ``_in_file`` and ``_at_row``."""
    return docs.select(*columns, F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))


def attach(docs: DataFrame, values: DataFrame, name: str) -> DataFrame:
    """``docs``, a table read from files, with a whole number for each row that ``values`` has; other rows are left out.

    ``values`` has ``_in_file``, ``_at_row`` and the number, once for a row. One task
    holds the numbers of one file. The new column replaces one of the same name.
    """
    root = scratch_path(docs.sparkSession, "row-values")
    place = lambda file: f"{root}/{xxhash.xxh64_hexdigest(file)}"

    def store(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(ROW)
        write_array(place(frame[FILE].iloc[0]), frame[[ROW, "value"]].to_numpy("<i8").ravel())
        return frame[[FILE]].head(1)

    named = values.select(FILE, ROW, F.col(name).cast("long").alias("value"))
    stored = {file for (file,) in named.groupBy(FILE).applyInPandas(store, f"{FILE} string").collect()}

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, known = None, np.empty((0, 2), "<i8")
        for batch in batches:
            files = batch.column(FILE).dictionary_encode()
            rows, numbers = batch.column(ROW).to_numpy(), np.zeros(batch.num_rows, "i8")
            found = np.zeros(batch.num_rows, bool)
            for code, current in enumerate(files.dictionary.to_pylist()):
                if current != file:
                    file = current
                    known = map_array(place(file), "<i8").reshape(-1, 2) if file in stored else known[:0]
                if len(known):
                    here = np.flatnonzero(files.indices.to_numpy() == code)
                    at = np.minimum(np.searchsorted(known[:, 0], rows[here]), len(known) - 1)
                    hit = known[at, 0] == rows[here]
                    found[here[hit]], numbers[here[hit]] = True, known[at[hit], 1]
            kept = batch.select(columns).append_column("value", pa.array(numbers))
            yield kept.filter(pa.array(found))

    columns = [c for c in docs.columns if c != name]
    schema = docs.select(*columns, F.lit(0).cast("long").alias("value")).schema
    return with_places(docs, *columns).mapInArrow(look_up, schema).withColumnRenamed("value", name)
