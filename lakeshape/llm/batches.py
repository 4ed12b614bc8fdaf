"""Running a plain Python generator over the rows of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 2_000


def map_rows(df: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str | StructType) -> DataFrame:
    """Apply ``work`` to each partition: it reads row tuples and yields row tuples.

    Rows arrive and leave in small batches, so a partition is never held whole.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(schema)

        def rows() -> Iterator[tuple]:
            for batch in batches:
                for start in range(0, batch.num_rows, ROWS_PER_BATCH):
                    part = batch.slice(start, ROWS_PER_BATCH)
                    yield from zip(*(column.to_pylist() for column in part.columns))

        def packed(out: list[tuple]) -> pa.RecordBatch:
            columns = zip(*out)
            return pa.RecordBatch.from_arrays([pa.array(c, type=types.field(n).type) for n, c in zip(names, columns)], schema=types)

        out: list[tuple] = []
        for row in work(rows()):
            out.append(row)
            if len(out) >= ROWS_PER_BATCH:
                yield packed(out)
                out = []
        if out:
            yield packed(out)

    return df.mapInArrow(run, schema)
