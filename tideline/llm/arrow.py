"""Running Arrow functions over texts: shipped code, pieces of bounded size."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Text that is worked on at once; a worker's arrays take many times as much memory.
PIECE_BYTES = 500_000
PACKAGE = Path(__file__).resolve().parents[1]


def ship_package(spark: SparkSession) -> None:
    """Sends this library to the executors once a session, so that none needs it installed."""
    context = spark.sparkContext
    name = f"{PACKAGE.name}.zip"
    if any(f.endswith(f"/{name}") for f in context.listFiles):
        return
    path = os.path.join(tempfile.mkdtemp(), name)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for file in sorted(PACKAGE.rglob("*.py")):
            archive.write(file, file.relative_to(PACKAGE.parent))
    context.addPyFile(path)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema) -> DataFrame:
    """`df.mapInArrow` with this library at hand on the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def pieces(batches: Iterable[pa.RecordBatch], text: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about `limit` bytes; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = done = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a column as UTF-8 bytes; empty for null."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def map_texts(df: DataFrame, text: Column, keys: Sequence[Column], added: str,
              function: Callable[[pa.Array], Sequence[pa.Array]]) -> DataFrame:
    """`keys` and the columns `added` that `function` works out from each text.

    The function takes a bounded block of texts (null where a text is) and returns an array for
    each column of `added`. Keys with the name of an added column give way to it.
    """
    rows = df.select(F.struct(*keys).alias("keys"), text.alias("text"))
    new = T.StructType.fromDDL(added)
    names = ["keys", *(f"{i}" for i in range(len(new)))]
    schema = T.StructType([rows.schema["keys"], *(T.StructField(n, f.dataType) for n, f in zip(names[1:], new))])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("keys"), *function(batch.column("text"))], names=names)

    kept = [F.col(f"keys.`{f.name}`") for f in rows.schema["keys"].dataType if f.name not in new.names]
    return map_batches(rows, mapped, schema).select(
        *kept, *(F.col(n).alias(f.name) for n, f in zip(names[1:], new)))
