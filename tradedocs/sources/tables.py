"""Readers for the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradedocs.session import table_path

MAIL_COLUMNS = ("message_id", "sent_on", "received_on", "sender", "subject", "attachments")


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, name))


def read_mail(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delivered mail items: ``message_id, sent_on, received_on, sender, subject, attachments``."""
    return read_table(spark, sf_dir, "lc_mail")


def read_drop_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listing of the shared drop folder: ``path, modification_time, length, content``."""
    return read_table(spark, sf_dir, "lc_drop")


def read_bank_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Routing and parsing rules, one row per bank."""
    return read_table(spark, sf_dir, "bank_rules")
