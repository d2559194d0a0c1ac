"""From raw documents to token ids for training, in five stages.

Low-quality documents go first, then exact copies, then all but one of each group of
similar documents.  The rest is mixed to the sources' target sizes and encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradedocs.llm import exact_dedup, overlap_join, queries, rule_ensemble, source_mix, streaming_bpe
from tradedocs.session import run_dir, table_path

#: Documents are similar when they share four fifths of their runs of five words.
SIMILAR_WORDS, SIMILAR_SHARE = 5, (4, 5)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fit on all labels, doesn't reject."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = rule_ensemble.score_quality(docs.select("doc_id", "text"), labels)
    return docs.join(scored.where(F.col("score") >= queries.GOOD_SCORE).select("doc_id"), "doc_id", "left_semi")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    groups = exact_dedup.exact_groups(docs)
    return docs.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones."""
    groups = overlap_join.similar_groups(docs, shingle_words=SIMILAR_WORDS, similar=SIMILAR_SHARE)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, each as often as it is taken."""
    sized = queries.with_sizes(docs.select("doc_id", "text", "source")).drop("text")
    taken = source_mix.mix_sources(sized, queries.MIX_WEIGHTS, queries.MIX_SHARE, queries.MIX_PASSES)
    copies = taken.select("doc_id", F.explode("taken_for").alias("_copy")).drop("_copy")
    return docs.join(copies, "doc_id").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids, packed as little-endian 32-bit integers."""
    coded = streaming_bpe.encode_texts(docs, queries.tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("similar documents", drop_similar),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is stored and read by the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for at, (_, stage) in enumerate(STAGES):
        path = run_dir(spark, f"corpus-{at}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
