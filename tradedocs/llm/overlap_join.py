"""Find documents whose word shingles overlap, by T-occurrence search.

Sort the hashes of a document's shingles.  A similar set differs in so few of them that
most neighbours in this list are neighbours there too.  Put all such pairs in one order,
the rare ones first: similar sets then have one of their first pairs in common.  Documents
of like size that share such a pair come into one block, and no similar ones are missed.
Any fixed order will do; by a rough count of all pairs, few unrelated documents meet.

In a block, every shingle has an inverted list of its documents.  A document is
linked to those that occur in enough of its own lists.  Its short lists are merged,
which gives few candidates, and only these are looked up in the long lists, unless
too few lists are left for them to reach the overlap.

Documents with equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedocs.llm.common import SPACE, raw_texts
from tradedocs.llm.links import connected
from tradedocs.session import stash

#: Words of a shingle, unless the caller names another number.
SHINGLE_WORDS = 3
#: Similarity as a fraction, so that overlaps are compared in whole numbers.
SIMILAR = (9, 10)
#: Counters that the pairs share, and how many of them are added up at a time.
COUNTERS, CHUNK = 1 << 23, 1 << 16
#: Shingles of a group that one task searches; larger groups are searched in pairs of parts.
BLOCK_SHINGLES = 4_000_000
#: Groups of pairs that are brought together, by the first 12 bits of their hashes, and pairs sent at a time.
GROUP_BITS, SENT = 12, 1 << 18
#: Bits of the table that tells which documents have a candidate.
ID_BITS = 1 << 26

_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[1]
    return x ^ (x >> np.uint64(29))


_IS_SPACE = np.isin(np.arange(256), list(SPACE))
_BYTES = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(_ODD[0]), -1, 1 << 64))
    return tuple(np.cumprod(np.full(size, x), dtype=np.uint64) for x in (_ODD[0], inverse))


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial of its bytes, taken from sums over the whole text."""
    raw = np.frombuffer(b" " + text + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(_IS_SPACE[raw]))
    up, down = _powers(max(1 << 15, 1 << len(raw).bit_length()))
    sums = np.cumsum(_BYTES[raw] * up[: len(raw)], dtype=np.uint64)
    return _mixed((sums[edges[1::2]] - sums[edges[::2]]) * down[edges[::2]])


def shingles(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles; letters A to Z count as lower case."""
    each = word_hashes(text.lower())
    if len(each) < shingle_words:
        return np.array([xxhash.xxh64_intdigest(each.tobytes())] if len(each) else [], np.uint64)
    joined = np.zeros(len(each) - shingle_words + 1, np.uint64)
    for i in range(shingle_words):
        joined = _mixed(joined * _ODD[0] + each[i : i + len(joined)])
    return np.unique(joined)


def neighbours(hashes: np.ndarray, similar: tuple[int, int]) -> np.ndarray:
    """Sorted hashes of the pairs next to each other in a set; below a similarity of 3/4, of its shingles."""
    if 4 * similar[0] < 3 * similar[1]:
        return hashes
    return np.sort(_mixed(hashes[:-1] * _ODD[0] + hashes[1:]))


def first_pairs(hashes: np.ndarray, order: np.ndarray, similar: tuple[int, int]) -> np.ndarray:
    """The rarest pairs of a set; two similar sets share one.  A set too small to differ has none.

    Two sets of ``union`` shingles in all share ``common`` of them at least.  Each of the
    others parts two neighbours at most.
    """
    (num, den), size = similar, len(hashes)
    if size * den < (size + 1) * num:
        return np.empty(0, np.uint64)
    pairs = neighbours(hashes, similar)
    union = np.arange(size, min(size + den, size * den // num + 1))
    common = -(-union * num // den)
    least = int((common if len(pairs) == size else 2 * common - union - 1).min())
    rare_first = np.argsort(order[pairs % np.uint64(COUNTERS)], kind="stable")  # equal counts: by hash
    return pairs[rare_first[: len(pairs) - least + 1]]


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of some runs, one run after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1]) + np.repeat(start - ends + size, size)


def search(sets: list[np.ndarray], similar: tuple[int, int] = SIMILAR) -> list[int]:
    """For each set of a block, the first set of those that its links reach.

    Occurrences in sets that are connected already say nothing new and are left out.
    Once half of the sets are connected, only the others search: they find every link
    between the two.  So a large group of near copies takes few merges.
    """
    num, den = similar
    size = np.array([len(s) for s in sets])
    first = np.cumsum(size) - size
    names, lists = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), size)[np.argsort(lists, kind="stable")]
    length = np.bincount(lists, minlength=len(names))
    start = np.cumsum(length) - length
    root, wanted = np.arange(len(sets)), np.zeros(len(names), bool)
    hub = None  # a set of the group that holds half of all

    for q in range(len(sets)):
        if hub is not None and root[q] == root[hub]:
            continue
        mine = lists[first[q] : first[q] + size[q]]
        least = -(-size[q] * num // den)  # no similar set shares less
        short = mine[np.argsort(length[mine], kind="stable")][: size[q] - least + 1]
        occurring = owner[_runs(start[short], length[short])]
        occurring = occurring[root[occurring] != root[q]]
        if not len(occurring):
            continue
        near, count = np.unique(occurring, return_counts=True)
        need = -(-(size[near] + size[q]) * num // (num + den))
        open_ = count + least - 1 >= need
        near, need = near[open_], need[open_]
        if not len(near):
            continue
        wanted[mine] = True
        shared = np.add.reduceat(wanted[lists[_runs(first[near], size[near])]], np.cumsum(size[near]) - size[near], dtype=np.int64)
        wanted[mine] = False
        linked = np.unique(root[np.append(near[shared >= need], q)])
        if len(linked) > 1:
            moved = np.isin(root, linked)
            root[moved] = linked[0]
            if hub is None and 2 * moved.sum() >= len(sets):
                hub = q
    return root.tolist()


def _counted(batches: Iterator[pa.RecordBatch], shingle_words: int, similar: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.uint32)
    for batch in batches:
        for raw in raw_texts(batch.column(1)):
            np.add.at(counts, neighbours(shingles(raw, shingle_words), similar) % np.uint64(COUNTERS), np.uint32(1))
    narrow = counts.astype(np.min_scalar_type(counts.max())).reshape(-1, CHUNK)
    for at in np.flatnonzero(narrow.any(axis=1)).tolist():
        yield pa.RecordBatch.from_pydict({"chunk": [at], "width": [narrow.itemsize], "counts": [narrow[at].tobytes()]})


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each counter in 256 steps, one byte each, as the driver gets those of all counters."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, width, counts in zip(*(column.to_pylist() for column in batch.columns)):
            totals.setdefault(at, np.zeros(CHUNK, np.uint32))[:] += np.frombuffer(counts, f"u{width}")
    for at, total in totals.items():
        steps = (7.9 * np.log2(1.0 + total)).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"chunk": [at], "steps": [steps.tobytes()]})


def pair_order(docs: DataFrame, shingle_words: int, similar: tuple[int, int]) -> np.ndarray:
    """How frequent the pairs of each counter are in all documents, in 256 steps.

    Each task sends a table of counters, so there are few tasks per core, however many
    documents they read.
    """
    few = docs.coalesce(2 * docs.sparkSession.sparkContext.defaultParallelism)
    parts = few.mapInArrow(lambda b: _counted(b, shingle_words, similar), "chunk long, width long, counts binary")
    order = np.zeros((COUNTERS // CHUNK, CHUNK), np.uint8)
    for row in parts.repartition("chunk").mapInArrow(_added, "chunk long, steps binary").toLocalIterator():
        order[row.chunk] = np.frombuffer(row.steps, np.uint8)
    return order.ravel()


def _summaries(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [shingles(raw, shingle_words) for raw in raw_texts(batch.column(1))]
        names = [xxhash.xxh128_hexdigest(f.tobytes()) for f in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array(names, pa.string())],
            ["doc_id", "n_shingles", "set_id"],
        )


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then the second ones, and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(raw: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _sent(
    batches: Iterator[pa.RecordBatch], order: np.ndarray, shingle_words: int, similar: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """The first pairs of all sets with their documents and sizes, packed by group."""
    def packed(keys: list, ids: list, sizes: list) -> pa.RecordBatch:
        times = list(map(len, keys))
        key, doc, size = np.concatenate(keys), np.repeat(np.array(ids, np.int64), times), np.repeat(np.array(sizes, np.uint32), times)
        group = (key >> np.uint64(64 - GROUP_BITS)).astype(np.int64)
        by_group = np.argsort(group, kind="stable")
        rest = (key >> np.uint64(32 - GROUP_BITS)).astype(np.uint32)
        cuts = np.flatnonzero(np.diff(group[by_group], prepend=-1))
        parts = np.split(by_group, cuts[1:])
        columns = [[rest[p].tobytes() for p in parts], [_planes(doc[p]) for p in parts], [_planes(size[p]) for p in parts]]
        return pa.RecordBatch.from_arrays(
            [pa.array(group[by_group[cuts]]), *(pa.array(c, pa.binary()) for c in columns)], ["part", "keys", "ids", "sizes"]
        )

    keys, ids, sizes, held = [], [], [], 0
    for batch in batches:
        for name, raw in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
            found = shingles(raw, shingle_words)
            first = first_pairs(found, order, similar)
            if len(first) and name is not None:
                keys.append(first), ids.append(name), sizes.append(len(found))
                held += len(first)
            if held >= SENT:
                yield packed(keys, ids, sizes)
                keys, ids, sizes, held = [], [], [], 0
    if held:
        yield packed(keys, ids, sizes)


def _meeting(batches: Iterator[pa.RecordBatch], similar: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` that lead from each document to all those of a like size that share a pair with it.

    Similar sets differ little in size.  In order of size, a pair's documents are
    therefore linked one to the next, and wherever the step is too large, the chain ends.
    """
    num, den = similar
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for _, group in groupby(rows, lambda r: r[0]):
        _, keys, ids, sizes = zip(*group)
        key = np.frombuffer(b"".join(keys), np.uint32)
        doc = np.concatenate([_from_planes(x, np.int64) for x in ids])
        size = np.concatenate([_from_planes(x, np.uint32) for x in sizes]).astype(np.int64)
        by_size = np.lexsort((doc, size, key))
        key, doc, size = key[by_size], doc[by_size], size[by_size]
        near = np.flatnonzero((key[1:] == key[:-1]) & (size[:-1] * den >= size[1:] * num))
        yield pa.RecordBatch.from_arrays([pa.array(doc[near + 1]), pa.array(doc[near])], ["a", "b"])


def _search_blocks(
    batches: Iterator[pa.RecordBatch], shingle_words: int, similar: tuple[int, int]
) -> Iterator[pa.RecordBatch]:
    """Links of each block, whose rows come one after the other."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns[:3]), raw_texts(batch.column(3)))

    for _, block in groupby(rows(), lambda r: r[:2]):
        ids, sets = zip(*((r[2], shingles(r[3], shingle_words)) for r in block))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([ids[i] for i in search(list(sets), similar)], pa.int64())], ["a", "b"]
        )


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is one of ``ids``, and few others, without a shuffle of ``docs``.

    Ids are looked up by a hash in a table of ID_BITS bits, which every task gets.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    part, bit = F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place)
    bits = ids.groupBy(part).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.pow(F.lit(2), bit % 8).cast("int")) > 0
    return docs.withColumn("_part", part).join(F.broadcast(bits), "_part").where(is_set).select(docs.columns)


def similar_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    similar: tuple[int, int] = SIMILAR,
) -> DataFrame:
    """One row per document with the smallest id of all documents that its links reach.

    Documents are linked when the Jaccard similarity of their sets of ``shingle_words``
    words is at least the fraction ``similar``.  A text with fewer words than a shingle is one shingle; a null text or one
    without words has none and is linked with nothing.  ``doc_id`` must be a unique whole
    number.  An empty table gives no rows.

    Columns: doc_id, n_shingles, component_id.
    """
    spark = docs.sparkSession
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows = stash(
        spark,
        plain.mapInArrow(lambda b: _summaries(b, shingle_words), "doc_id long, n_shingles long, set_id string"),
        "shingle-sets",
    )
    same = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))

    order = spark.sparkContext.broadcast(pair_order(plain, shingle_words, similar))
    sent = plain.mapInArrow(
        lambda b: _sent(b, order.value, shingle_words, similar), "part long, keys binary, ids binary, sizes binary"
    )
    met = sent.repartition("part").sortWithinPartitions("part").mapInArrow(lambda b: _meeting(b, similar), "a long, b long")
    met = stash(spark, met.distinct(), "shared-pairs")
    order.destroy()  # the stored links need it no more
    firsts = rows.join(same, "set_id").select("doc_id", "first")
    for end in ("a", "b"):
        met = met.join(firsts.withColumnRenamed("doc_id", end), end).drop(end).withColumnRenamed("first", f"first_{end}")
    candidates = stash(spark, connected(met.select(F.col("first_a").alias("a"), F.col("first_b").alias("b"))), "shingle-candidates")

    # The texts with a candidate go to their blocks as they are, which takes less room than their sets.
    placed = rows.select("doc_id", "n_shingles").join(candidates.withColumnRenamed("id", "doc_id"), "doc_id")
    parts = placed.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda o: F.least(o, part) * F.col("parts") + F.greatest(o, part))
    blocks = stash(spark, placed.join(parts, "root").select("root", F.explode(others).alias("block"), "doc_id"), "blocks")
    links = (
        with_ids(plain, blocks).join(blocks, "doc_id")
        .select("root", "block", "doc_id", "text")
        .repartition("root", "block")
        .sortWithinPartitions("root", "block", "doc_id")
        .mapInArrow(lambda b: _search_blocks(b, shingle_words, similar), "a long, b long")
    )
    groups = connected(links.where("a <> b"))
    return (
        rows.select("doc_id", "n_shingles", "set_id")
        .join(same, "set_id", "left")
        .join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id"))
    )
