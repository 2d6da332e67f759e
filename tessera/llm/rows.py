"""Applies a Python function to each whole text, in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tessera.session import ship_package

#: Text that a task holds in Python at once, in bytes; a longer text comes alone.
TOGETHER = 1 << 21


def cut_by_size(batches: Iterator[pa.RecordBatch], column: int, limit: int = TOGETHER) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts add up to about ``limit`` bytes, or lists to so many entries."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(start, end - start)


def map_texts(
    docs: DataFrame, id_col: str, text_col: str, make: Callable[[], Callable], fields: str, batched: bool = False
) -> DataFrame:
    """One row per document: ``doc_id`` and the values that a function gives for its text.

    ``make`` runs once per task and returns that function; ``fields`` is the
    DDL of its values.  A ``batched`` function takes a list of texts and
    returns a list or an Arrow array for each field.  A null text is read as
    empty.  The id keeps its type, and null or repeated ids pass through.
    """
    values = _parse_datatype_string(fields)
    schema = StructType([StructField("doc_id", docs.schema[id_col].dataType), *values.fields])
    names = values.names
    types = [to_arrow_type(field.dataType) for field in values.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in cut_by_size(batches, 1):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            if batched:
                columns = function(texts)
            else:
                columns = zip(*map(function, texts), strict=True) if texts else [[] for _ in names]
            arrays = [c if isinstance(c, pa.Array) else pa.array(list(c), t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=["doc_id", *names])

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string")).mapInArrow(run, schema)
