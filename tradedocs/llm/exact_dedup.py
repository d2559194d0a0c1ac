"""Exact deduplication by partitioned hash tables that compare complete texts.

Rows are partitioned by a hash of their text, one more hash digit at a time,
until the texts of each bucket fit a table in memory.  The table probes from
slot to slot and compares whole texts, so equal hashes never merge rows.  The
shuffle holds the buckets, spilling to disk as it must.

Equal texts that meet in one input partition are joined before the shuffle.  A
text that a third of all rows share is therefore shuffled once per partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedocs.llm.common import SPACE, raw_texts
from tradedocs.session import stash

#: Bytes of distinct text that a table holds.
TABLE_BYTES = 64 << 20
#: Hash digits (of 4 bits) by which buckets are split at most.
MOST_DIGITS = 15


class TextTable:
    """An open-addressing hash table from complete texts to the row that brought each first."""

    def __init__(self):
        self.slots: list[tuple[bytes, int] | None] = [None] * 1024
        self.used = self.held = 0

    def _find(self, text: bytes) -> int:
        at = hash(text) % len(self.slots)
        while (slot := self.slots[at]) and slot[0] != text:
            at = (at + 1) % len(self.slots)
        return at

    def owner(self, text: bytes, row: int) -> int:
        """The row that first brought this text; ``row`` if it is new."""
        at = self._find(text)
        if self.slots[at]:
            return self.slots[at][1]
        self.slots[at] = (text, row)
        self.used += 1
        self.held += len(text)
        if self.used * 3 > len(self.slots) * 2:
            old, self.slots = self.slots, [None] * (2 * len(self.slots))
            for slot in filter(None, old):
                self.slots[self._find(slot[0])] = slot
        return row


def _within_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the first row of its text; only that one carries the text on."""
    table = TextTable()
    for batch in batches:
        out: list[tuple] = []
        for row, raw in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
            text = raw.translate(None, SPACE)
            first = table.owner(text, row)
            out.append((row, len(raw.decode()), first, hashlib.sha256(text).hexdigest(), text if first == row else None))
            if table.held > TABLE_BYTES:
                table = TextTable()
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
        columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
        if out:
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "first", "text_sha256", "content"])


def _within_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the first row of its text in its bucket; buckets come one after the other."""
    table, bucket = TextTable(), None
    for batch in batches:
        rows, groups = batch.column(1).to_pylist(), []
        for at, row, text in zip(batch.column(0).to_pylist(), rows, batch.column(2)):
            if at != bucket:
                table, bucket = TextTable(), at
            groups.append(table.owner(text.as_py(), row))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(groups, pa.int64())], ["first", "group"])


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the row that stays of all texts equal to its own.

    Texts are equal when they are identical after white space is deleted; a null
    text counts as empty, and all empty texts are equal.  The row whose original
    text has the most code points stays, on ties that with the smallest id.
    ``doc_id`` must be a unique whole number.  An empty table gives no rows.

    Columns: doc_id, keep_id, group_size, kept, text_sha256 (of the text without
    white space).
    """
    spark = docs.sparkSession
    rows = stash(
        spark,
        docs.select(F.col(doc_id).cast("long"), text).mapInArrow(
            _within_partitions, "doc_id long, n_chars long, first long, text_sha256 string, content binary"
        ),
        "exact-groups",
    )
    texts = rows.where("content IS NOT NULL").select("first", "content")
    key = F.xxhash64("content")

    def bucket(digits: int):
        return F.shiftrightunsigned(key, 64 - 4 * digits) if digits else F.lit(0).cast("long")

    sizes = texts.select(key.alias("key"), F.length("content").alias("bytes"))
    sizes = stash(spark, sizes.groupBy("key").agg(F.sum("bytes").alias("bytes")), "exact-group-sizes")
    digits = 0
    while digits < MOST_DIGITS:
        of = F.shiftrightunsigned("key", 64 - 4 * digits) if digits else F.lit(0)
        full = sizes.groupBy(of.alias("bucket")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("keys"))
        if full.where(f"bytes > {TABLE_BYTES} AND keys > 1").isEmpty():
            break
        digits += 1
    digits = max(digits, 2)  # so that small tables are spread over tasks, too

    groups = (
        texts.withColumn("bucket", bucket(digits))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .select("bucket", "first", "content")
        .mapInArrow(_within_buckets, "first long, group long")
    )
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").alias("keep_id")))
    firsts = rows.groupBy("first").agg(F.count("*").alias("n"), best.alias("best")).join(groups, "first")
    firsts = stash(spark, firsts, "exact-group-firsts")
    kept = firsts.groupBy("group").agg(F.sum("n").alias("group_size"), F.min("best").alias("best"))
    # a group reaches its rows through the first one of each partition, never as a whole
    decided = firsts.select("first", "group").join(kept, "group").select("first", F.col("best.keep_id").alias("keep_id"), "group_size")
    return (
        rows.select("doc_id", "first", "text_sha256")
        .join(decided, "first")
        .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
    )
