"""Document bytes to text, with a reason for every document that cannot be read.

Plain UTF-8 payloads are checked and cast inside the JVM: a size guard, then
``is_valid_utf8`` on the bytes reinterpreted as a string, so decoding costs
no Python round trip.  A caller with another format (real PDFs) passes a
``decoder`` and the same guards run first; the decoder then runs in Arrow
batches with ``mapInArrow``.
"""

from __future__ import annotations

import sys

from typing import Callable, Iterator, Optional

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark import cloudpickle

# Ship this module's task functions by value, so executors run them without
# having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BYTES = 1_000_000

EMPTY, TOO_LARGE, DECODE = "empty", "too_large", "decode"


def payload_error(content: Column, max_bytes: Optional[int] = MAX_BYTES) -> Column:
    """``empty``, ``too_large`` or NULL, checked in that order; without ``max_bytes`` any size will do."""
    size = F.length(content)
    empty = F.when(content.isNull() | (size == 0), F.lit(EMPTY))
    return empty if max_bytes is None else empty.when(size > max_bytes, F.lit(TOO_LARGE))


def decode_utf8(df: DataFrame, max_bytes: Optional[int] = MAX_BYTES, keep: tuple[str, ...] = ("bank", "pdf_name")) -> DataFrame:
    """``keep`` columns plus ``text`` and ``error`` for a ``content`` column of UTF-8 bytes."""
    raw = F.col("content").cast("string")
    guard = payload_error(F.col("content"), max_bytes)
    error = F.coalesce(guard, F.when(~F.is_valid_utf8(raw), F.lit(DECODE)))
    staged = df.select(*keep, "content", error.alias("error"))
    return staged.select(
        *keep, F.when(F.col("error").isNull(), F.col("content").cast("string")).alias("text"), "error"
    )


def _decode_batches(decoder: Callable[[bytes], str], keep: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, errors = [], []
            for content, err in zip(batch.column("content").to_pylist(), batch.column("error").to_pylist()):
                if err is not None:
                    texts.append(None)
                    errors.append(err)
                    continue
                try:
                    texts.append(decoder(content))
                    errors.append(None)
                except Exception:
                    texts.append(None)
                    errors.append(DECODE)
            columns = [*(batch.column(k) for k in keep), pa.array(texts, pa.string()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "text", "error"])

    return run


def decode_documents(
    df: DataFrame,
    max_bytes: Optional[int] = MAX_BYTES,
    decoder: Optional[Callable[[bytes], str]] = None,
    keep: tuple[str, ...] = ("bank", "pdf_name"),
) -> DataFrame:
    """Decode ``content`` into ``text`` with an ``error`` reason; never fails the run."""
    if decoder is None:
        return decode_utf8(df, max_bytes, keep)
    guarded = df.select(*keep, "content", payload_error(F.col("content"), max_bytes).alias("error"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in guarded.schema.fields if f.name in keep)
    return guarded.mapInArrow(_decode_batches(decoder, keep), f"{schema}, text string, error string")
