"""Deal rows into shards by jump consistent hashing.

A key's shard is found by jumps: from shard ``b`` the key jumps to the first shard
count at which it would move on, which a random draw that depends only on the key and
``b`` decides.  The last jump inside the given count is its shard.  There is no table of
shards, and when one shard is added, only the keys whose next jump lands on it move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradedocs.operators.numbering import numbered

#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16


def jump(key: Column, shards: int) -> Column:
    """The shard of ``key`` among ``shards``, and among one more, as a struct ``shard, grown_shard``."""

    def step(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at.next), 11) + 1) / F.lit(2.0**53)
        landing = F.least((at.next + 1) / draw, F.lit(shards + 1.0)).cast("int")  # beyond that, all landings are alike
        return F.when(at.next >= shards, at).otherwise(_jumped(at.next, landing))

    def end(at: Column) -> Column:
        grown = F.when(at.next == shards, at.next).otherwise(at.shard)
        return F.struct(at.shard.alias("shard"), grown.alias("grown_shard"))

    # every jump moves on by one shard at least, so as many steps as shards always suffice
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), _jumped(F.lit(-1), F.lit(0)), step, end)


def _jumped(shard: Column, landing: Column) -> Column:
    return F.struct(shard.alias("shard"), landing.alias("next"))


def assign_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its shard and its place there.

    Rows of equal ``doc_id``, null included, share a shard, in which all rows have places
    from 0 without gaps, in order of ``doc_id``.  A null text counts as empty.  An empty
    table gives no rows; other columns are not read.

    Columns: doc_id, size (bytes of the stored row), text_crc32, shard, grown_shard (the
    shard if there were one more), slot (the place).
    """
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        jump(F.col(doc_id), shards).alias("_at"),
    ).select("doc_id", "size", "text_crc32", "_at.*")
    return numbered(rows, "slot", [F.col(c) for c in ("doc_id", "size", "text_crc32")], within=("shard",))


def write_shards(docs: DataFrame, shards: int, path: str, doc_id: str = "doc_id") -> None:
    """Store whole rows in one folder per shard; large shards take several files.

    ``path`` must not exist yet.  A column named ``shard`` is replaced.
    """
    placed = docs.withColumn("shard", jump(F.col(doc_id), shards).shard)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
