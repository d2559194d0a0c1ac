"""Keep one row per key by an explicit order (files saved under one name)."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key in ``order``.

    ``row_number() == 1`` lets Spark put a partial group limit before the
    shuffle, so each map task sends at most one row per key; a hot key costs
    one row per task, not one row per copy.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")


def survivor_order() -> list[Column]:
    """Which copy of a name stays: earliest sent, then lowest id, then last position."""
    return [F.col("sent_on").asc_nulls_last(), F.col("message_id").asc(), F.col("pos").desc()]


def dedupe_by_name(df: DataFrame) -> DataFrame:
    """One staged copy per ``(bank, pdf_name)``."""
    return first_per_key(df, ["bank", "pdf_name"], survivor_order())


def first_advice(df: DataFrame) -> DataFrame:
    """One advice per embedded name: lowest container name, then last member."""
    return first_per_key(df, ["pdf_name"], [F.col("parent_name").asc(), F.col("member_pos").desc()])
