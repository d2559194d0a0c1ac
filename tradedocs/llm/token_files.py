"""Token ids in grammar-compressed files with random access.

Documents are written in ascending id order.  Each block of ids is compressed
by recursive pairing: every round gives the frequent pairs of neighbouring
symbols a new symbol each and puts it in their place.  The file keeps those
rules and the number of ids that each symbol stands for, so a reader can find
and expand any range of a block without expanding the rest.

A file is a Parquet table with one row per block, which any store that Spark
writes to can hold: ``shard`` and ``block`` give its place, ``doc_ids`` and
``doc_sizes`` its documents, ``symbols`` and ``rules`` its compressed ids.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradedocs.llm.common import raw_texts
from tradedocs.llm.streaming_bpe import WordBpe

#: First symbol that stands for a pair; ids of all tokenizers lie below it.
FIRST_RULE = 1 << 24
#: Ids in a block, unless its last document is longer.
BLOCK_IDS = 1 << 20
#: A pair is frequent if it occurs this often in a block.
FREQUENT = 4
#: Block positions are broadcast up to this many blocks, and joined by shuffle beyond.
BROADCAST_BLOCKS = 1_000_000

FILE_SCHEMA = (
    "shard int, block int, n_ids long, doc_ids binary, doc_sizes binary, symbols binary, rules binary"
)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (one row of two symbols each) for a block of ids.

    Each round replaces the most frequent pair and those at least a sixteenth as
    frequent, until no pair is frequent any more.
    """
    symbols, rules = ids.astype(np.uint32), np.empty((0, 2), np.uint32)
    settled = 0  # no pair of two symbols below this one is frequent

    def slots(pairs: np.ndarray) -> np.ndarray:
        return (pairs * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32)

    while len(symbols) > FREQUENT:
        at, halves = None, (symbols[:-1], symbols[1:])
        if settled:
            at = np.flatnonzero(np.maximum(*halves) >= settled)
            if len(at) < FREQUENT:
                break
            halves = symbols[at], symbols[at + 1]
        pairs = halves[0].astype(np.uint64)
        pairs <<= np.uint64(32)
        pairs |= halves[1]
        ranked = np.sort(pairs)
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        times = np.diff(starts, append=len(ranked))
        if times.max() < FREQUENT:
            break
        least = max(FREQUENT, times.max() // 16)
        if least == FREQUENT:  # all frequent pairs go now, so later ones have a new symbol
            settled = FIRST_RULE + len(rules)
        frequent = ranked[starts[times >= least]]
        # a table of hashes rules out most other pairs before the search
        maybe = np.zeros(1 << 20, bool)
        maybe[slots(frequent)] = True
        likely = np.flatnonzero(maybe[slots(pairs)])
        at, pairs = likely if at is None else at[likely], pairs[likely]
        rule = np.minimum(np.searchsorted(frequent, pairs), len(frequent) - 1)
        own = frequent[rule] == pairs
        at, rule = at[own], rule[own]
        # of pairs that overlap in a row, every second one is replaced
        first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, np.arange(len(at)), 0))
        free = (np.arange(len(at)) - first) % 2 == 0
        at, rule = at[free], rule[free]
        used = np.bincount(rule, minlength=len(frequent)) > 0
        frequent, rule = frequent[used], (np.cumsum(used) - 1)[rule]
        symbols[at] = FIRST_RULE + len(rules) + rule
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
        halves = np.stack([frequent >> np.uint64(32), frequent & np.uint64(0xFFFFFFFF)], 1)
        rules = np.concatenate([rules, halves.astype(np.uint32)])
    return symbols, rules


def _slots(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The rule of each symbol, and the number of rules for a plain id."""
    return np.where(symbols >= FIRST_RULE, symbols.astype(np.int64) - FIRST_RULE, len(rules))


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for, and 1 for a plain id at the end."""
    lengths = [1] * (len(rules) + 1)
    for k, (left, right) in enumerate(_slots(rules, rules).tolist()):
        lengths[k] = lengths[left] + lengths[right]
    return np.array(lengths)


def read_range(symbols: np.ndarray, rules: np.ndarray, start: int, stop: int) -> np.ndarray:
    """The ids at ``start`` to ``stop`` of a block, expanding only the symbols that cover them."""
    lengths = expansion_lengths(rules)
    ends = np.cumsum(lengths[_slots(symbols, rules)])
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    before = int(ends[first - 1]) if first else 0
    part = symbols[first : last + 1]
    at = np.append(before, ends[first:last])[: len(part)] - before
    ids = np.empty(int(ends[min(last, len(ends) - 1)]) - before if len(part) else 0, np.uint32)
    while len(part):
        nested = part >= FIRST_RULE
        ids[at[~nested]] = part[~nested]
        left, right = rules[part[nested] - FIRST_RULE].T
        at = at[nested]
        part, at = np.concatenate([left, right]), np.concatenate([at, at + lengths[_slots(left, rules)]])
    return ids[start - before : stop - before]


class LibraryBpe(WordBpe):
    """Encodes words with the model of the tokenizers library."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json, pieces=500_000)
        self.model = Tokenizer.from_str(tokenizer_json).model

    def _word(self, word: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(self.in_alphabet(word))]).tobytes()


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> LibraryBpe:
    return LibraryBpe(tokenizer_json)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every whole text, append ``end_id``, and write all ids in ascending id order.

    A null or empty text is written as ``end_id`` alone.  Repeated ids are kept,
    next to each other.  An empty table gives files without blocks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer_json).encode, np.array([end_id], "<u4").tobytes()
        shard, block, names, parts, held = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            symbols, rules = compress(np.frombuffer(b"".join(parts), "<u4"))
            values = (shard, block, held, np.array(names, "<i8").tobytes(),
                      np.array([len(p) // 4 for p in parts], "<i8").tobytes(), symbols.tobytes(), rules.tobytes())
            types = (pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 4)
            columns = [c.split()[0] for c in FILE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], columns)

        for batch in batches:
            for name, raw in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
                names.append(name)
                parts.append(encode(raw) + end)
                held += len(parts[-1]) // 4
                if held >= BLOCK_IDS:
                    yield row()
                    block, names, parts, held = block + 1, [], [], 0
        if names:
            yield row()

    ordered = docs.select(F.col(doc_id).cast("long"), text).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def _starts(files: DataFrame) -> DataFrame:
    """The number of ids before each block: shards first, then the blocks of each shard."""
    head = files.select("shard", "block", "n_ids")
    before = F.sum("n_shard").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = head.groupBy("shard").agg(F.sum("n_ids").alias("n_shard")).select("shard", before.alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    return (
        head.withColumn("inside", inside)
        .join(shards, "shard")
        .select("shard", "block", (F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))).alias("start"))
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, packed ``token_ids``."""
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    starts = _starts(files)
    if files.select("block").count() <= BROADCAST_BLOCKS:
        starts = F.broadcast(starts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                symbols = np.frombuffer(row["symbols"], np.uint32)
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                ids = read_range(symbols, rules, 0, row["n_ids"]).tobytes()
                sizes = np.frombuffer(row["doc_sizes"], "<i8")
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(row["doc_ids"], "<i8")),
                        pa.array(row["start"] + ends - sizes),
                        pa.array(sizes),
                        pa.array([ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )

    return files.join(starts, ["shard", "block"]).mapInArrow(
        run, "doc_id long, start long, n_tokens long, token_ids binary"
    )
