"""Read fields of a document by patterns learnt from documents whose fields are known.

A field's pattern names the words in front of the value and tells where the value ends:
with its kind of characters, its line, a closing word or the words behind it.  Every place
where an example holds the known value suggests such patterns.  The one that is right most
often comes first, then the one that is best for the documents that it leaves unread, and
so on.  Nothing here knows what a field means.
"""

from __future__ import annotations

import re
from collections import Counter
from typing import Iterator, Optional, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradedocs.operators.dedupe import first_per_key

#: Examples of a bank that patterns are learnt from; of more, those with the lowest hashes count.
EXAMPLES = 400
#: Patterns that are tried per field, and those that are kept at most.
TRIED, KEPT = 200, 12
#: Words in front of a value that a pattern may name.
WORDS_BEFORE = 5
#: Columns of learnt patterns.
RULES = "bank string, field string, rank int, pattern string, n_right long, n_wrong long"


def lines_of(text: Optional[str]) -> str:
    """``text`` with single spaces and line ends between words."""
    return "\n".join(" ".join(line.split()) for line in (text or "").splitlines() if line.strip())


def _plain(words: str) -> str:
    return r"\s".join(map(re.escape, words.split()))


def _kind(value: str) -> str:
    """A pattern for words of the characters that ``value`` is made of."""
    classes = [c for c, found in ((r"\d", r"\d"), ("A-Z", "[A-Z]"), ("a-z", "[a-z]")) if re.search(found, value)]
    return "[" + "".join(classes + [re.escape(c) for c in sorted(set(re.sub("[0-9A-Za-z]", "", value)))]) + "]+"


def _befores(text: str, start: int) -> Iterator[str]:
    """Patterns for the words in front of a value; those with digits stand for any such word."""
    words = re.findall(r"\S+\s?", text[max(0, start - 200) : start])[-WORDS_BEFORE:]
    parts = [(r"\S*\d\S*" if re.search(r"\d", w) else re.escape(w.rstrip())) + (r"\s" if w[-1].isspace() else "") for w in words]
    for n in range(1, len(parts) + 1):
        if re.search(r"\d", words[-n]):
            continue  # a pattern starts with a word of its own
        yield "".join(parts[-n:])
        if n > 1 and words[-1].isalpha():  # joined to the value, as a currency to its amount
            yield "".join(parts[-n:-1]) + "[A-Z]+"


def _values(text: str, start: int, end: int) -> Iterator[str]:
    """Patterns that match from ``start`` to ``end`` and tell why the value ends there."""
    value, behind = text[start:end], text[end : end + 80].split()
    for kind in (_kind(value), r"\S+"):
        if not re.search(r"\s", value) and re.compile(kind).match(text, start).end() == end:
            yield kind
    if text[end : end + 1] in ("", "\n"):
        yield r"[^\n]+" + r"\n[^\n]+" * value.count("\n")
    if " " in value and value.split()[-1].isalpha():
        yield r"[^\n]*?\s" + re.escape(value.split()[-1]) + r"(?!\S)"
    for n in (1, 2):
        if len(behind) >= n and not re.search(r"\d", "".join(behind[:n])):
            yield r"[\s\S]+?(?=\s" + _plain(" ".join(behind[:n])) + ")"


def suggested(text: str, value: str) -> set[str]:
    """Patterns that fit one of the places where ``text`` holds ``value``."""
    return {
        f"{before}({inner})"
        for place in re.finditer(_plain(value), text)
        for before in _befores(text, place.start())
        for inner in _values(text, *place.span())
    }


def read_value(text: str, patterns: Sequence[re.Pattern]) -> Optional[str]:
    """What the first pattern that fits finds, with single spaces."""
    found = next((m for p in patterns if (m := p.search(text))), None)
    return " ".join(found[1].split()) if found else None


def learnt(texts: Sequence[str], values: Sequence[Optional[str]]) -> list[tuple[str, int, int]]:
    """Patterns in the order in which they are to be tried, and how often each was right and wrong."""
    texts, values = [lines_of(t) for t in texts], [" ".join((v or "").split()) for v in values]
    counts = Counter(p for t, v in zip(texts, values) if v for p in suggested(t, v))
    tried = sorted(counts, key=lambda p: (-counts[p], len(p), p))[:TRIED]
    reads = {p: [read_value(t, [re.compile(p)]) for t in texts] for p in tried}
    left, chosen = range(len(texts)), []
    while left and len(chosen) < KEPT:
        scored = []
        for at, p in enumerate(tried):
            fits = [reads[p][i] == values[i] for i in left if reads[p][i] is not None]
            scored.append((sum(fits) / (len(fits) + 2), -at, sum(fits), len(fits)))
        _, at, right, n = max(scored, default=(0, 0, 0, 0))
        if 2 * right <= n:
            break
        chosen.append((tried[-at], right, n - right))
        left = [i for i in left if reads[tried[-at]][i] is None]
    return chosen


def learn_rules(examples: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Patterns per bank and field from ``examples``: bank, pdf_name, text and the known ``fields``.

    A field that is NULL or empty in an example has no value there.  Columns: see RULES.
    """
    dealt = examples.withColumn("_slot", F.pmod(F.xxhash64("pdf_name"), F.lit(EXAMPLES)))
    sample = first_per_key(dealt, ["bank", "_slot"], [F.xxhash64("pdf_name", F.lit(1)), F.asc("pdf_name")])
    known = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    pairs = sample.select("bank", "pdf_name", "text", known.alias("known")).select("bank", "pdf_name", "text", "known.*")

    def learn(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pdf_name")
        rows = learnt(group["text"].tolist(), [v if isinstance(v, str) else None for v in group["value"]])
        return pd.DataFrame(
            [(*key, rank, *row) for rank, row in enumerate(rows)], columns=[c.split()[0] for c in RULES.split(", ")]
        )

    return pairs.groupBy("bank", "field").applyInPandas(learn, RULES)


def read_by_rules(docs: DataFrame, rules: DataFrame, fields: Sequence[str]) -> DataFrame:
    """``bank, pdf_name, field, value`` for each document (``bank, pdf_name, text``) and field.

    ``rules`` is a table that ``learn_rules`` made, which holds at most KEPT rows per bank and
    field.  The value is NULL where no pattern fits.
    """
    patterns: dict[tuple[str, str], list[str]] = {}
    for r in rules.orderBy("bank", "field", "rank").collect():
        patterns.setdefault((r.bank, r.field), []).append(r.pattern)

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compiled = {key: [re.compile(p) for p in found] for key, found in patterns.items()}
        for frame in frames:
            rows = [
                (bank, name, field, read_value(text, compiled.get((bank, field), [])))
                for bank, name, text in zip(frame["bank"], frame["pdf_name"], map(lines_of, frame["text"]))
                for field in fields
            ]
            yield pd.DataFrame(rows, columns=["bank", "pdf_name", "field", "value"])

    return docs.select("bank", "pdf_name", "text").mapInPandas(read, "bank string, pdf_name string, field string, value string")
