"""Rank documents for many queries at once, by BM25 in whole numbers.

A document's length enters its scores only through a rounded normaliser.  Documents of
equal normaliser form a stratum, in which a term's impact depends on nothing but how often
it occurs; each stratum keeps its postings by term and count, and computes an impact once
per count.  The impacts of the largest counts bound what any document of the stratum can
score.  A query visits the strata by falling bounds and stops when no bound reaches the
scores it has.

Every task indexes and searches the documents it reads, for all queries; the best of
each task are ranked together at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradedocs.llm.common import raw_texts
from tradedocs.session import stash

#: A document of average length has normaliser 100; this share of it follows the length.
LENGTH_SHARE = 50
#: Weight of the normaliser in an impact, in hundredths per thousand occurrences: k1 = 2.
SATURATION = 20
#: Bytes of queries that are searched together, in one pass over the documents.
QUERY_BYTES = 1 << 24
#: Postings that a task indexes together.
CHUNK = 1 << 22
#: Documents of the first strata that a query visits; each further visit takes twice as many.
FIRST_VISIT = 256

#: ASCII digits and lower-cased letters stay, all other ASCII characters separate terms.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))

SEARCH_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM documents
), postings AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY ALL),
totals AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS terms FROM lengths),
wanted AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
    FROM wanted JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), totals
    GROUP BY ALL
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""


def terms_of(raw: bytes) -> list[bytes]:
    """The terms of a text, in order; only A to Z are lower-cased."""
    return raw.translate(_FOLDED).split()


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, terms, counts = [], [], []
        for raw in raw_texts(batch.column(1)):
            words = terms_of(raw)
            sought = np.array([t for t in map(vocabulary.get, words) if t is not None], np.int32)
            each, n = np.unique(sought, return_counts=True)
            lengths.append(len(words))
            terms.append(each.tobytes())
            counts.append(n.astype(np.int32).tobytes())
        columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])


def _document_counts(batches: Iterator[pa.RecordBatch], n_terms: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_terms, np.int64)
    for batch in batches:
        counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_terms)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(counts[filled])], ["term", "n"])


def _runs(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of some runs, one run after the other."""
    ends = np.cumsum(size)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)


class StratifiedIndex:
    """Postings of some documents, grouped by term and stratum and ordered by count."""

    def __init__(self, doc_ids: np.ndarray, norms: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, n_terms: int):
        self.doc_ids = doc_ids
        norm_of, stratum = np.unique(norms, return_inverse=True)
        self.stratum_size = np.bincount(stratum, minlength=len(norm_of))
        owner = np.repeat(np.arange(len(doc_ids)), sizes)
        order = np.lexsort((counts, stratum[owner], terms))
        self.owner, terms, counts, strata = owner[order], terms[order], counts[order].astype(np.int64), stratum[owner][order]

        def heads(*columns: np.ndarray) -> np.ndarray:
            return np.flatnonzero(np.any([np.diff(c, prepend=-1) != 0 for c in columns], axis=0))

        level = heads(terms, strata, counts)
        impacts = 1_000_000_000 * counts[level] // (1000 * counts[level] + SATURATION * norm_of[strata[level]])
        self.impacts = np.repeat(impacts, np.diff(level, append=len(terms)))
        self.start = heads(terms, strata)
        self.size = np.diff(self.start, append=len(terms))
        self.stratum = strata[self.start]
        self.top = self.impacts[self.start + self.size - 1]
        self.lists = np.bincount(terms[self.start], minlength=n_terms)  # a term has one list in each of its strata
        self.first_list = np.cumsum(self.lists) - self.lists

    def search(self, terms: np.ndarray, weights: np.ndarray, best: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` highest of ``best`` and this index's documents, as rows of score and id."""
        lists = _runs(self.first_list[terms], self.lists[terms])
        weight = np.repeat(weights, self.lists[terms])
        bounds = np.bincount(self.stratum[lists], weight * self.top[lists], len(self.stratum_size))
        visits = np.argsort(-bounds, kind="stable")
        passed, upto, docs = np.cumsum(self.stratum_size[visits]), 0, FIRST_VISIT
        while upto < len(visits):
            least = best[-1, 0] if len(best) == most else 1
            if bounds[visits[upto]] < least:
                break
            end = max(upto + 1, int(np.searchsorted(passed, docs, "right")))
            open_ = np.zeros(len(bounds), bool)
            open_[visits[upto:end]] = True
            chosen = np.flatnonzero(open_[self.stratum[lists]])
            size = self.size[lists[chosen]]
            places = _runs(self.start[lists[chosen]], size)
            # sums stay far below 2**53, so doubles hold them exactly
            scores = np.bincount(self.owner[places], np.repeat(weight[chosen], size) * self.impacts[places], len(self.doc_ids))
            found = np.flatnonzero(scores >= least)
            best = np.concatenate([best, np.stack([scores[found].astype(np.int64), self.doc_ids[found]], 1)])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))][:most]
            upto, docs = end, 2 * docs
        return best


def _search(
    batches: Iterator[pa.RecordBatch], queries: list[tuple], n_terms: int, docs: int, words: int, most: int
) -> Iterator[pa.RecordBatch]:
    best = [np.empty((0, 2), np.int64)] * len(queries)

    def indexes() -> Iterator[StratifiedIndex]:
        held, postings = [], 0
        for batch in batches:
            held.append(batch)
            postings += sum(len(t.as_py()) for t in batch.column("terms")) // 4
            if postings >= CHUNK:
                yield index(pa.Table.from_batches(held))
                held, postings = [], 0
        if held:
            yield index(pa.Table.from_batches(held))

    def index(table: pa.Table) -> StratifiedIndex:
        terms = table.column("terms").to_pylist()
        return StratifiedIndex(
            table.column("doc_id").to_numpy(),
            100 - LENGTH_SHARE + LENGTH_SHARE * table.column("n_terms").to_numpy() * docs // words,
            np.array([len(t) // 4 for t in terms], np.int64),
            np.frombuffer(b"".join(terms), np.int32),
            np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int32),
            n_terms,
        )

    for each in indexes():
        best = [each.search(terms, weights, have, most) for (_, terms, weights), have in zip(queries, best)]
    for number, ((item, _, _), have) in enumerate(zip(queries, best)):
        columns = [pa.array([number] * len(have), pa.int64()), pa.array([item] * len(have), pa.int64()),
                   pa.array(have[:, 1]), pa.array(have[:, 0])]
        yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])


def _search_together(docs: DataFrame, items: list, most: int) -> DataFrame:
    """The best documents for some queries, in one pass over the texts."""
    spark = docs.sparkSession
    vocabulary: dict[bytes, int] = {}
    sought = [(i, {vocabulary.setdefault(t, len(vocabulary)) for t in terms_of((text or "").encode())}) for i, text in items]
    sent = spark.sparkContext.broadcast(vocabulary)
    stored = stash(
        spark,
        docs.mapInArrow(lambda b: _postings(b, sent.value), "doc_id long, n_terms long, terms binary, counts binary"),
        "postings",
    )
    n_docs, n_words = stored.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    n_terms, holding = len(vocabulary), np.zeros(len(vocabulary))
    counted = stored.select("terms").mapInArrow(lambda b: _document_counts(b, n_terms), "term long, n long")
    for term, n in counted.groupBy("term").agg(F.sum("n")).collect():
        holding[term] = n
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    queries = []
    for item, terms in sought:
        terms = np.array(sorted(terms), np.int64)
        queries.append((item, terms, weights[terms]))
    queries = spark.sparkContext.broadcast(queries)
    named = stored.where("doc_id IS NOT NULL AND n_terms > 0")
    return named.mapInArrow(
        lambda b: _search(b, queries.value, n_terms, n_docs, n_words, most), "query long, item_id long, doc_id long, score long"
    )


def search(
    docs: DataFrame,
    items: DataFrame,
    most: int = 50,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``most`` documents that score highest for each item's text, if above 0.

    Each distinct term of an item counts once.  A null or empty text has no terms: such an
    item gets no rows, and such a document is never found.  Rows of equal ``item_id`` are
    ranked each on its own.  A document without an id counts in the statistics but isn't
    returned.  Other columns are not read.  Items beyond ``QUERY_BYTES`` are searched in
    further passes over the documents.

    Columns: item_id, rank (from 1; of equal scores the smaller ``doc_id`` goes first), doc_id, score.
    """
    plain = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    wanted = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text"))
    passes = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = None
    for at in range(passes):
        some = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == at).collect()
        part = _search_together(plain, some, most).withColumn("_pass", F.lit(at))
        found = part if found is None else found.unionByName(part)
    place = F.row_number().over(Window.partitionBy("_pass", "query").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")
