"""Remove long strings that occur more than once, as a suffix array would find them.

Sorting all suffixes of a corpus is out of reach, and only those that repeat matter.
Every window of WINDOW bytes is anchored at its substring with the smallest hash, so
equal windows have equal anchors at the same offset.  The consecutive windows of one
anchor form a stretch of text.  Stretches of equal bytes repeat as a whole and need no
more than a count.  For the others, those of one anchor are compared exactly:

Each task holds the stretches of its shards, aligned at their anchors, in the order in
which they came.  That interleave is refined from the last column to the first: a
stable partition by the column's bytes, which are the Burrows-Wheeler symbols of the
suffixes that follow.  The refined order sorts the longer suffixes without comparing
them again, and the prefix that neighbours have in common grows with it.  Where it
reaches WINDOW, the window that starts there lies in a repeated interval.

Most strings of an anchor's length that two texts share stand in different surroundings.
A window reaches half of its other bytes or more to one side of its anchor, so only
stretches that agree there with another one are compared.

An anchor may have very many stretches, as a line that a third of all texts hold.  Those
are cut into runs of fewer windows, which are anchored at all the bytes that the windows
of a run have in common.  Runs that stay too many are cut into single windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedocs.llm.common import raw_texts
from tradedocs.session import stash

WINDOW = 400
ANCHOR = 32
#: Window starts that one anchor can serve.
REACH = WINDOW - ANCHOR + 1
#: Bytes of a text that are hashed at a time; an anchor's place must fit PLACE_BITS.
PIECE, PLACE_BITS = 1 << 19, 20
#: Stretches that are refined together, give or take those of one anchor.
TOGETHER = 20_000
#: Different stretches that one anchor may have; if it has more, they are cut into runs of fewer windows.
CROWD, RUNS = 5_000, (41, 1)
#: Bytes that each window has before its anchor, or else behind it.
SIDE = (REACH - 1) // 2
STRETCH = "doc_id long, anchor long, content long, place long, first long, last long, before int, behind int"

_BASE = 0x9E3779B97F4A7C15


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each substring of ANCHOR bytes, by doubling its length."""
    h, width, factor = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F), 1, _BASE
    while width < ANCHOR:
        h = h[:-width] * np.uint64(factor) + h[width:]
        width, factor = 2 * width, factor * factor & (1 << 64) - 1
    h = (h ^ (h >> np.uint64(32))) * np.uint64(_BASE)
    return h ^ (h >> np.uint64(29))


def stretches(raw: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, place of the anchor, first and last window start) for all windows of a text."""
    for base in range(0, max(1, len(raw) - WINDOW + 1), PIECE):
        text = np.frombuffer(raw[base : base + PIECE + WINDOW - 1], np.uint8)
        if len(text) < WINDOW:
            return
        keys = _gram_hashes(text)
        keys = keys >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(keys), dtype=np.uint64)
        least, width = keys, 1
        while 2 * width <= REACH:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[: len(keys) - REACH + 1], least[REACH - width :])
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        last = np.append(first[1:], len(least)) - 1
        anchors = (least[first] >> np.uint64(PLACE_BITS)).tolist()
        places = (least[first] & np.uint64((1 << PLACE_BITS) - 1)).tolist()
        for anchor, place, s, e in zip(anchors, places, first.tolist(), last.tolist()):
            yield anchor, base + place, base + s, base + e


def repeated_starts(groups: np.ndarray, texts: list[bytes], offsets: list[int]) -> np.ndarray:
    """Which windows of each stretch also start in another stretch of its group.

    ``groups`` is ascending; ``offsets`` tells how far each anchor lies from its stretch's
    start.  The result has a row per stretch and a column per start, counted back from
    the anchor: column c stands for the window that starts REACH - 1 - c bytes before it.
    """
    k, left = len(texts), REACH - 1
    width = left + WINDOW
    symbols = np.full((width, k), 256, np.int64)  # 256: outside the stretch, equal to nothing
    for i, (text, offset) in enumerate(zip(texts, offsets)):
        symbols[left - offset : left - offset + len(text), i] = np.frombuffer(text, np.uint8)
    order, shared = np.arange(k), np.zeros(k + 1, np.int64)
    repeated = np.zeros((k, REACH), bool)
    base = groups * 257
    for column in range(width - 1, -1, -1):
        key = base[order] + symbols[column, order]
        came = np.argsort(key, kind="stable")
        key, order = key[came], order[came]
        same = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] % 257 != 256)) + 1
        before, grown = shared, np.zeros(k + 1, np.int64)
        if len(same):
            # neighbours now were apart before: what they share is the least of all between them
            spans = np.stack([came[same - 1] + 1, came[same] + 1], 1).ravel()
            grown[same] = np.minimum.reduceat(before, spans)[::2] + 1
        shared = grown
        if column < REACH:
            hit = np.flatnonzero(shared[:k] >= WINDOW)
            repeated[order[hit], column] = repeated[order[hit - 1], column] = True
    return repeated


def runs(raw: bytes, anchor: int, place: int, first: int, last: int, reach: int) -> Iterator[tuple[int, int, int, int]]:
    """A stretch as runs of ``reach`` windows, each anchored at the bytes that all its windows hold."""
    while first <= last:
        run = (place - first) // reach
        latest = place - run * reach
        common = raw[latest : latest - reach + 1 + WINDOW]
        end = min(last, latest)
        yield xxhash.xxh3_64_intdigest(b"%d %d " % (anchor, run) + common) >> 1, place, first, end
        first = end + 1


def sides(raw: bytes, place: int, first: int, last: int) -> tuple[int | None, int | None]:
    """Short hashes of the SIDE bytes before and behind an anchor, where a window of its stretch holds them."""
    before, behind = raw[place - SIDE : place] if place - first >= SIDE else None, None
    if place - last <= SIDE:
        behind = raw[place + ANCHOR : place + ANCHOR + SIDE]
    return tuple(None if side is None else xxhash.xxh3_64_intdigest(side) & 0xFFFF for side in (before, behind))


def _described(doc: int, raw: bytes, found: Iterator[tuple[int, int, int, int]], whole: bool) -> Iterator[tuple]:
    """Rows of STRETCH; runs, which are not ``whole`` stretches, count as alike on both sides."""
    for anchor, place, s, e in found:
        content = xxhash.xxh3_64_intdigest(raw[s : e + WINDOW], place - s) >> 1
        yield doc, anchor, content, place, s, e, *(sides(raw, place, s, e) if whole else (0, 0))


def _stretch_batch(out: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in STRETCH.split(", ")]
    types = [pa.int64()] * 6 + [pa.int32()] * 2
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc, raw in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1))):
            out += _described(doc, raw, stretches(raw), whole=True)
        if out:
            yield _stretch_batch(out)


def _find_runs(batches: Iterator[pa.RecordBatch], reach: int) -> Iterator[pa.RecordBatch]:
    """The stretches that each document lends, as runs."""
    for batch in batches:
        for doc, raw, wanted in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)), batch.column(2).to_pylist()):
            out = []
            for x in wanted:
                out += _described(doc, raw, runs(raw, x["anchor"], x["place"], x["first"], x["last"], reach), whole=False)
            yield _stretch_batch(out)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that each document lends to a comparison."""
    for batch in batches:
        out = []
        for doc, raw, wanted in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)), batch.column(2).to_pylist()):
            out += [(x["anchor"], doc, x["place"], x["first"], raw[x["first"] : x["last"] + WINDOW]) for x in wanted]
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), types)], ["anchor", "doc_id", "place", "first", "bytes"]
            )


def _refine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def result(held: list[tuple]) -> pa.RecordBatch:
        anchors, docs, places, firsts, texts = zip(*held)
        groups = np.unique(np.array(anchors), return_inverse=True)[1]
        found = repeated_starts(groups, list(texts), [p - f for p, f in zip(places, firsts)])
        edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        at, start = np.nonzero(edges == 1)
        _, stop = np.nonzero(edges == -1)
        shift = np.array(places)[at] - (REACH - 1)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.array(docs)[at], pa.int64()), pa.array(shift + start), pa.array(shift + stop - 1 + WINDOW)],
            ["doc_id", "start", "stop"],
        )

    held: list[tuple] = []
    for _, group in groupby(rows(), lambda r: r[0]):
        held += group
        if len(held) >= TOGETHER:
            yield result(held)
            held = []
    if held:
        yield result(held)


def _lending(docs: DataFrame, lent: DataFrame) -> DataFrame:
    """Documents with the stretches that they lend."""
    wanted = lent.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "place", "first", "last")).alias("wanted"))
    wanted = stash(docs.sparkSession, wanted, "stretches-lent")  # Spark knows its size then, and may leave the texts in place
    return docs.join(wanted, "doc_id").select("doc_id", "text", "wanted")


def _alike(kinds: DataFrame) -> DataFrame:
    """Those of ``kinds`` that agree with another one of their anchor before or behind it."""
    spark = kinds.sparkSession
    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1").select("anchor")
    mixed = stash(spark, kinds.join(mixed, "anchor").select("anchor", "content", "lender"), "stretches-mixed")
    each = F.inline(F.array(*[F.struct(F.lit(i).alias("side"), F.col(f"lender.{c}").alias("hash")) for i, c in enumerate(("before", "behind"))]))
    halves = mixed.select("anchor", "content", each).where("hash IS NOT NULL")
    shared = halves.groupBy("anchor", "side", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    near = halves.join(shared, ["anchor", "side", "hash"]).select("anchor", "content")
    return stash(spark, mixed.join(near, ["anchor", "content"], "left_semi"), "stretches-alike")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (``start`` to before ``stop``, in bytes) covered by repeated windows; they may overlap."""
    spark = docs.sparkSession
    found = stash(spark, docs.mapInArrow(_find_stretches, STRETCH), "stretches")
    lender = F.min(F.struct("doc_id", "place", "first", "last", "before", "behind")).alias("lender")
    spans = []
    for reach in (*RUNS, None):
        kinds = stash(spark, found.groupBy("anchor", "content").agg(F.count("*").alias("n"), lender), "stretch-kinds")
        whole = found.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
        spans.append(whole.select("doc_id", F.col("first").alias("start"), (F.col("last") + WINDOW).alias("stop")))

        alike = _alike(kinds)
        crowded = alike.groupBy("anchor").agg(F.count("*").alias("kinds")).where(F.col("kinds") > CROWD).select("anchor")
        done = reach is None or crowded.isEmpty()
        few = alike if done else alike.join(crowded, "anchor", "left_anti")
        spans.append(
            _lending(docs, few.select("lender.*", "anchor"))
            .mapInArrow(_cut, "anchor long, doc_id long, place long, first long, bytes binary")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
            .mapInArrow(_refine, "doc_id long, start long, stop long")
        )
        if done:
            break
        lent = _lending(docs, alike.join(crowded, "anchor").select("lender.*", "anchor"))
        found = stash(spark, lent.mapInArrow(lambda b: _find_runs(b, reach), STRETCH), "stretch-runs")
    return reduce(DataFrame.unionByName, spans)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"]
    for batch in batches:
        out = []
        for doc, raw, spans in zip(batch.column(0).to_pylist(), raw_texts(batch.column(1)), batch.column(2).to_pylist()):
            kept, end, runs = [], 0, 0
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > end or not runs:
                    kept.append(raw[end : span["start"]])
                    runs += 1
                end = max(end, span["stop"])
            kept = b"".join([*kept, raw[end:]])
            out.append((doc, len(raw), len(raw) - len(kept), runs, kept))
        types = (*[pa.int64()] * 4, pa.binary())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the bytes that lie in a string of WINDOW bytes found twice or more.

    Texts count as UTF-8 bytes, and matches never cross documents.  The string may repeat
    in the same document and overlap itself.  Every occurrence goes, the first included.  A
    null text is empty; texts shorter than WINDOW stay whole.  ``doc_id`` must be a unique
    whole number.  An empty table gives no rows.

    Columns: doc_id, n_bytes, n_removed, n_spans (removed runs), kept_bytes (the rest; it
    may cut a character in two).
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    spans = repeated_spans(plain).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    spans = stash(docs.sparkSession, spans, "repeated-spans")
    return (
        plain.join(spans, "doc_id", "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")
    )
