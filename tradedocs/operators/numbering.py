"""Places of rows in an order, without gaps and without a task that holds them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradedocs.session import stash


def numbered(rows: DataFrame, name: str, order: list[Column], within: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` with their place in ``order``, from 0 and without gaps, as column ``name``.

    Each group of equal ``within`` values, which may not be null, has places of its own.
    Rows are dealt out by ranges of the order, so no task holds a whole group; a range's
    places start where the ranges before it end.  Rows equal in ``order`` take turns in any way.
    """
    dealt = rows.repartitionByRange(*within, *order).withColumn("_range", F.spark_partition_id())
    dealt = stash(rows.sparkSession, dealt, "numbered")
    keys = [*within, "_range"]
    before = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    starts = starts.select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    placed = dealt.withColumn("_place", place).join(starts, keys)
    return placed.select(*rows.columns, (F.col("_start") + F.col("_place")).alias(name))
