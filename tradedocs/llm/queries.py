"""The operators of this package, applied to the tables of a data folder.

Each function takes the session and the folder, reads whole tables and returns one
row per document or conversation, with digests in place of long texts and ids.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedocs.llm import (
    exact_dedup,
    importance_sampling,
    jump_sharding,
    line_cleaning,
    overlap_join,
    ranked_search,
    repeated_spans,
    rule_ensemble,
    source_mix,
    streaming_bpe,
    surrogates,
    token_files,
)
from tradedocs.llm.common import add_columns, raw_texts
from tradedocs.session import run_dir, table_path

#: Weights of the mix, repeating over the sources in order; words of the mix per word of input.
MIX_WEIGHTS, MIX_SHARE, MIX_PASSES = [5.0, 2.0, 1.0], 1.5, 2
#: Key of the stand-ins for personal data.  Set SURROGATE_KEY to keep them the same across sessions.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
#: A text is predicted to be good from this score on.
GOOD_SCORE = 0.3
#: Shards that documents are dealt into.
SHARDS = 40
#: Documents drawn of a hundred, and the seed of the draw.
DRAWN_PERCENT, DRAW_SEED = 10, 2024


def tokenizer_file(name: str) -> str:
    """The JSON text of a tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    coded = streaming_bpe.encode_texts(documents(spark, sf_dir).select("doc_id", "text"), tokenizer).drop("text")
    back = streaming_bpe.decode_ids(coded, tokenizer)
    return back.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that links of nearly equal wording connect."""
    return overlap_join.similar_groups(documents(spark, sf_dir))


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once long repeated strings are removed."""
    left = repeated_spans.remove_repeats(documents(spark, sf_dir))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept_bytes").cast("string")).alias("kept_text"),
    )


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of all equal texts."""
    return exact_dedup.exact_groups(documents(spark, sf_dir))


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size`` (words of the whole text) and ``sources`` (its one source)."""
    import pyarrow as pa
    from pyspark.sql import types as T

    def words(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array((len(raw.split()) for raw in raw_texts(batch.column("text"))), pa.int64())]

    return add_columns(docs, [("size", T.LongType())], words).withColumn("sources", F.array("source"))


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of sources takes."""
    docs = with_sizes(documents(spark, sf_dir).select("doc_id", "text", "source")).drop("text")
    mix = source_mix.mix_sources(docs, MIX_WEIGHTS, MIX_SHARE, MIX_PASSES)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def _learnt_from(labels: DataFrame) -> DataFrame:
    """Labelled rows that the fit may see: a fifth, by the id's checksum, is held out."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt from four fifths of the labels."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = rule_ensemble.score_quality(documents(spark, sf_dir).select("doc_id", "text"), _learnt_from(labels))
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"),
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, and sum up what the files hold."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, sf_dir), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def private_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with surrogates in place of personal data."""
    return surrogates.replace_entities(documents(spark, sf_dir).select("doc_id", "text"), SURROGATE_KEY)


def cleaned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Basic text counts of every document, and whether it stays after line cleaning."""
    return line_cleaning.quality_rules(documents(spark, sf_dir).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_clean_words",
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its shard and its place there; its id alone decides the shard."""
    dealt = jump_sharding.assign_shards(documents(spark, sf_dir), SHARDS)
    return dealt.withColumn("law", F.lit("key")).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the tenth drawn by it."""
    target = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return importance_sampling.resample(documents(spark, sf_dir), target, DRAWN_PERCENT, DRAW_SEED).drop("n_words")


def found_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item's words best."""
    return ranked_search.search(documents(spark, sf_dir), spark.read.parquet(table_path(sf_dir, "benchmark")))
