"""Adding columns that numpy or plain Python computes from whole texts, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakestrata.llm.bytegrams import text_bytes


def with_text_columns(docs: DataFrame, fields: str, compute: Callable[[list[bytes], list], list[pa.Array]], text: str = "text", key: Column | None = None) -> DataFrame:
    """``docs`` with the columns ``fields`` (a schema string), which replace columns of the same names.

    ``compute`` gets the UTF-8 texts of a batch (NULL as empty text) and its keys, and
    returns one array for each field. Other columns pass through unchanged.
    """
    new = T.StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    keep = [f for f in docs.schema if f.name.lower() not in taken]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = compute(text_bytes(b.column(b.num_columns - 2)), b.column(b.num_columns - 1).to_pylist())
            yield pa.RecordBatch.from_arrays([*b.columns[:-2], *found], [*b.schema.names[:-2], *new.names])

    inputs = docs.select(*(docs[f.name] for f in keep), docs[text].cast("binary").alias("__text"), (F.lit(0) if key is None else key).alias("__key"))
    return inputs.mapInArrow(rows, T.StructType([*keep, *new]))
