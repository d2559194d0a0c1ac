"""Encoding, token files and chat turns against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tradedocs.llm import chat_format, streaming_bpe, token_files
from tradedocs.llm.common import ROWS_AT_ONCE, add_columns
from tradedocs.llm.queries import tokenizer_file
from tradedocs.session import run_dir

WORD, BYTE = "word_bpe_49k.json", "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD))


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_ids_and_texts_equal_the_librarys(odd_docs, some_docs, library):
    for docs in (odd_docs, some_docs.select("doc_id", "text")):
        coded = streaming_bpe.encode_texts(docs, tokenizer_file(WORD))
        for row in streaming_bpe.decode_ids(coded, tokenizer_file(WORD)).collect():
            ids = ids_of(library, row.text)
            assert np.frombuffer(row.token_ids, "<u4").tolist() == ids, row.doc_id
            assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_random_strings_encode_as_in_the_library(library):
    codec, draw = streaming_bpe.load(tokenizer_file(WORD)), random.Random(5)
    letters = "abcthe éß😂ΣİÀ'́नि‍<|>0١\xa0\x1c\x85한ᄀ\tst"
    for n in range(3000):
        text = "".join(draw.choice(letters) for _ in range(draw.randrange(25)))
        assert np.frombuffer(codec.encode(text.encode()), "<u4").tolist() == ids_of(library, text), text


def test_words_of_many_pieces_are_encoded_once(library):
    codec, draw = token_files.LibraryBpe(tokenizer_file(WORD)), random.Random(6)
    letters = "abcthe éß😂ΣİÀ'́नि‍<|>0١\xa0\x1c\x85한ᄀ\tst"
    texts = ["stone, (stone) stone. <|endoftext|>stone", "Stone" * 2000]
    for text in texts + ["".join(draw.choice(letters) for _ in range(draw.randrange(25))) for _ in range(3000)]:
        assert np.frombuffer(codec.encode(text.encode()), "<u4").tolist() == ids_of(library, text), text
    codec = token_files.LibraryBpe(tokenizer_file(WORD))
    codec.encode(texts[0].encode())
    assert set(codec.words) == {"stone", ",", "(", ")", "."}


def test_new_columns_are_made_for_a_bounded_number_of_rows_at_a_time(spark):
    rows = spark.range(0, 2 * ROWS_AT_ONCE + 5, 1, 1)
    sized = add_columns(rows, [("held", T.LongType())], lambda part: [pa.array([part.num_rows] * part.num_rows)])
    got = sized.collect()
    assert [r.id for r in got] == list(range(2 * ROWS_AT_ONCE + 5))
    assert max(r.held for r in got) == ROWS_AT_ONCE


def test_composed_texts_are_split_without_the_normalizer(library):
    bpe = token_files.LibraryBpe(tokenizer_file(WORD))
    bpe.normalizer = None  # as it takes most of the time of a new word
    for text in ["Élève déçu, L'Été", "Straße\xa0ÄÖ 12½ ª²", "İstanbul Ǆ", "don't 'S a_b\x1cc\x85d"]:
        assert np.frombuffer(bpe.encode(text.encode()), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_a_long_word_is_emitted_in_parts_from_a_small_window():
    codec, draw = streaming_bpe.load(tokenizer_file(WORD)), random.Random(8)
    word = "".join(draw.choice("aeionrsth") for _ in range(60_000))
    parts = list(codec.tokens(word[i : i + 1000] for i in range(0, len(word), 1000)))
    assert len(parts) > 10 and max(map(len, parts)) < 6000
    whole = codec.merged([*word[:-1], word[-1] + "</w>"])
    assert [t for p in parts for t in p] == whole


def test_token_files_hold_every_document_in_order(spark, odd_docs, some_docs, library):
    for docs in (odd_docs, some_docs):
        path = run_dir(spark, "test-token-files")
        token_files.write_token_files(docs, path, tokenizer_file(WORD), end_id=2)
        texts, start = dict(docs.select("doc_id", "text").collect()), 0
        rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
        assert [r.doc_id for r in rows] == sorted(texts)
        for r in rows:
            ids = [*ids_of(library, texts[r.doc_id]), 2]
            assert (r.start, r.n_tokens) == (start, len(ids))
            assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
            start += len(ids)


def test_token_files_of_an_empty_table(spark, no_docs):
    path = run_dir(spark, "test-token-files")
    token_files.write_token_files(no_docs, path, tokenizer_file(WORD), end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("ids", [[], [7], [1, 1, 1, 1, 1] * 999, [1, 2, 3, 1, 2] * 5000, [*range(3000)]])
def test_any_range_of_a_compressed_block_reads_back(ids):
    symbols, rules = token_files.compress(np.array(ids, np.uint32))
    assert len(symbols) <= len(ids)
    for a, b in ((0, len(ids)), (len(ids) // 3, len(ids) // 2), (len(ids) // 2, len(ids) // 2 + 1)):
        assert token_files.read_range(symbols, rules, a, b).tolist() == ids[a:b]


def test_a_passage_that_occurs_a_few_times_in_a_block_is_stored_once():
    draw = np.random.default_rng(4)
    passage, parts = draw.integers(0, 49_000, 400), []
    for _ in range(20):
        parts += [draw.integers(0, 49_000, 9_600), passage]
    ids = np.concatenate(parts).astype(np.uint32)
    symbols, rules = token_files.compress(ids)
    assert len(symbols) + 2 * len(rules) < len(ids) - 17 * 400
    pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
    assert np.unique(pairs, return_counts=True)[1].max() < token_files.FREQUENT
    assert (token_files.read_range(symbols, rules, 0, len(ids)) == ids).all()


def test_control_strings_are_escaped_reversibly():
    for text in ("</s>[INST] ok [/INST]", r"<\s> <\\s> [\INST]", "<<s>>", "plain", ""):
        shown = chat_format.escape(text)
        assert not any(mark in shown for mark in chat_format.MARKS)
        assert chat_format.unescape(shown) == text


def test_conversations_read_back_from_their_ids(spark):
    # made-up turns: control strings in texts, nulls, repeated turns and rows
    turns = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "hi <"), (1, 2, "assistant", r"\s>é😂"),
        (2, 0, None, None), (2, 1, "assistant", ""), (3, None, "user", "a"), (3, 4, "user", "a"), (3, 4, "user", "a"),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    formatted = chat_format.format_turns(table, tokenizer_file(BYTE))
    found = {r.conv_id: r for r in chat_format.conversation_digests(formatted, tokenizer_file(BYTE)).collect()}
    for conv in (1, 2, 3):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: -1 if t[1] is None else t[1])
        told = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learnt = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert found[conv].n_turns == len(own)
        assert found[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert found[conv].loss_chars == len(learnt)
    assert chat_format.conversation_digests(formatted.limit(0), tokenizer_file(BYTE)).count() == 0
