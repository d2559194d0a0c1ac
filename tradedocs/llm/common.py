"""Helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: The characters that separate words: space, and tab to carriage return.
SPACE = b" \t\n\x0b\x0c\r"
#: Rows that get their new columns at a time, so that a worker holds few results at once.
ROWS_AT_ONCE = 1000


def add_columns(
    df: DataFrame,
    fields: list[tuple[str, T.DataType]],
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
) -> DataFrame:
    """``df`` with new columns that ``compute`` makes for each Arrow batch.

    All other columns pass through unchanged; a column of ``df`` that has a
    new column's name is replaced.  Rows keep their partition and order.
    """
    new = {name.lower() for name, _ in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    schema = T.StructType(kept + [T.StructField(n, t) for n, t in fields])
    names = [f.name for f in kept]
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                columns = [part.column(n) for n in names] + compute(part)
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow
                )

    return df.mapInArrow(run, schema)


def raw_texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow column; a null text is empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


class Memo(dict):
    """Results of ``compute`` by key, forgotten altogether when ``limit`` are held.

    Those of keys over ``LONGEST`` characters aren't held, so that text without spaces takes no more room.
    """

    LONGEST = 64

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.LONGEST:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value
