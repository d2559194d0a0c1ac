"""Draw the documents that look most like a target set of texts.

Words and runs of words are hashed into buckets, and the buckets' shares in the target
texts and in all documents give each bucket a gain: how much likelier the target is to
hold it.  A document's weight is the sum of the gains of its features.  With Gumbel noise
added, the highest scores are a sample without replacement in proportion to the weights.

The tokenizers library cuts the texts into words; it returns their offsets, and windows
over these make up the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from tradedocs.llm.common import raw_texts
from tradedocs.operators.numbering import numbered
from tradedocs.session import stash

#: A word of lower-cased text: digits, a to z and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@lru_cache(maxsize=1)
def _splitter() -> Split:
    return Split(Regex(WORD), behavior="removed", invert=True)


def word_spans(raw: bytes) -> list[tuple[int, int]]:
    """Byte offsets of the words of a lower-cased text."""
    text = PreTokenizedString(raw.decode())
    _splitter().pre_tokenize(text)
    return [span for _, span, _ in text.get_splits("original", "byte")]


def feature_buckets(raw: bytes, buckets: int, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words."""
    raw = raw.lower()  # of bytes, this changes A to Z only
    spans = word_spans(raw)
    found = [crc32(raw[start:end]) for start, end in spans]
    for size in range(2, longest + 1):
        for window in zip(*(spans[i:] for i in range(size))):
            found.append(crc32(b" ".join([raw[start:end] for start, end in window])))
    return len(spans), np.array(found, np.uint32) % np.uint32(buckets)


def _features(batches: Iterator[pa.RecordBatch], buckets: int, longest: int) -> Iterator[pa.RecordBatch]:
    narrow = np.min_scalar_type(buckets - 1)
    for batch in batches:
        words, found = [], []
        for raw in raw_texts(batch.column(1)):
            n, each = feature_buckets(raw, buckets, longest)
            words.append(n)
            found.append(each.astype(narrow).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(words, pa.int64()), pa.array(found, pa.binary())], ["doc_id", "n_words", "features"]
        )


def _counts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    narrow, counts = np.min_scalar_type(buckets - 1), np.zeros(buckets, np.int64)
    for batch in batches:
        for each in batch.column(0):
            counts += np.bincount(np.frombuffer(each.as_py(), narrow), minlength=buckets)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["bucket", "n"])


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket."""
    parts = features.select("features").mapInArrow(lambda b: _counts(b, buckets), "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in parts.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(target: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Whole thousandths of the log ratio of each bucket's smoothed shares."""
    more = (target + 1.0) * (everything.sum() + len(everything))
    less = (everything + 1.0) * (target.sum() + len(target))
    return np.floor(1000 * np.log(more / less)).astype(np.int64)


def _weights(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    narrow = np.min_scalar_type(len(gains) - 1)
    for batch in batches:
        found = [np.frombuffer(each.as_py(), narrow) for each in batch.column("features")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("n_words"),
                pa.array([len(f) for f in found], pa.int64()),
                pa.array([int(gains[f].sum()) for f in found], pa.int64()),
            ],
            ["doc_id", "n_words", "n_features", "weight"],
        )


def gumbel_noise(seed: int, doc_id: Column) -> Column:
    """Whole thousandths of Gumbel noise, fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / F.lit(2.0**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    seed: int,
    buckets: int = 10_000,
    longest: int = 1,
    least_words: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score every document by its likeness to the texts of ``target``, and draw the best.

    Of the documents with ``least_words`` words or more, ``percent`` in a hundred are drawn
    (rounded down), highest scores first; of equal scores the smaller id goes first.  Null
    texts have no words: their weight is 0, and they are drawn only if ``least_words`` is 0.
    Without target texts all weights are the documents' own rarity.  An empty table gives no
    rows.  Other columns are not read.

    Columns: doc_id, n_words, n_features, weight, score, rank (from 1; null if not drawn).
    """
    spark = docs.sparkSession
    schema = "doc_id long, n_words long, features binary"

    def featured(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(lambda b: _features(b, buckets, longest), schema)

    stored = stash(spark, featured(docs.select(F.col(doc_id).cast("long"), text)), "hashed-features")
    wanted = featured(target.select(F.lit(0).cast("long"), text))
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(stored, buckets))
    open_to_all = F.col("n_words") >= least_words
    drawn = stored.where(open_to_all).count() * percent // 100
    scored = stored.mapInArrow(
        lambda b: _weights(b, gains), "doc_id long, n_words long, n_features long, weight long"
    ).withColumn("score", F.col("weight") + gumbel_noise(seed, F.col("doc_id")))
    # documents that are too short come last, so they take no ranks from others
    placed = numbered(scored, "_place", [(~open_to_all).asc(), F.desc("score"), F.asc("doc_id")])
    rank = F.when(F.col("_place") < drawn, F.col("_place") + 1)
    return placed.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))
