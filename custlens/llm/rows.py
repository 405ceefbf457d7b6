"""Run a Python function over the texts of a table, one Arrow batch at a time."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts handed to one call together hold about this many bytes, so a worker's
# memory does not depend on how long the documents of a batch happen to be.
BYTES_PER_CALL = 2_000_000


def slices_by_size(texts: pa.Array, limit: int = BYTES_PER_CALL) -> Iterator[tuple[int, int]]:
    """Row ranges of an array of texts that hold about ``limit`` bytes each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, size in enumerate(sizes):
        if row > start and held + size > limit:
            yield start, row
            start, held = row, 0
        held += int(size)
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(df: DataFrame, ids: list[str], text: str, schema: StructType,
              start: Callable[[], Callable[[list[str]], list]]) -> DataFrame:
    """One output row per input row: the id columns, then what the function says.

    ``start`` runs once per task and returns the function that takes a list of
    texts (null texts come as '') and returns one list or Arrow array per result
    column.
    ``schema`` describes the result columns. Other input columns are ignored.
    """
    source = df.select(*[F.col(c) for c in ids], F.col(text).cast("string").alias("__text"))
    full = StructType([source.schema[c] for c in ids] + list(schema.fields))
    arrow = to_arrow_schema(full)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers hold many small strings and make no cycles; searching for
        # cycles would take as long as the work itself.
        gc.disable()
        try:
            function = start()
            for batch in batches:
                for low, high in slices_by_size(batch.column(len(ids))):
                    part = batch.slice(low, high - low)
                    results = function([t or "" for t in part.column(len(ids)).to_pylist()])
                    columns = [part.column(i).cast(arrow.field(i).type) for i in range(len(ids))]
                    columns += [values if isinstance(values, pa.Array)
                                else pa.array(values, type=arrow.field(len(ids) + i).type)
                                for i, values in enumerate(results)]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow)
        finally:
            gc.enable()

    return source.mapInArrow(work, full)
