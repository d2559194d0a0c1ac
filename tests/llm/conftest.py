"""Tables that the operators' tests share.  All texts are made up."""

from __future__ import annotations

import random

import pytest

WORDS = "the a river of stone light was under every old town and it ran north until snow fell".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Nulls, empty and tiny texts, equal and similar ones, and texts that repeat themselves."""
    base, passage = prose(1, 300), prose(2, 90)
    near = base.split()
    near[50] = "changed"
    far = base.split()
    far[10:290:20] = ["x"] * len(far[10:290:20])
    return [
        None, "", " \n\t", "one", "One", "two words", "two  words", base, base + " ", base, " ".join(near), " ".join(far),
        prose(3, 40) + "\n" + passage + "\n" + prose(4, 60), prose(5, 10) + " " + passage, passage + passage[:401],
        "ab" * 1000, "aaaa" * 300, "é" * 500 + "ß", "Ünïcode ΣΑΣ İstanbul 한국어 😂😂 it's they'll 12 <|endoftext|> don't",
        "\x1codd\x85space\xa0here there", "Line one.\n" * 80, prose(6, 9000), prose(7, 3000).replace(" ", ""),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with a clashing extra column, spread over several partitions."""
    rows = [(i, t, ["s1", None, "s0"][i % 3], "x") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(4)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, size string")


@pytest.fixture(scope="session")
def some_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
