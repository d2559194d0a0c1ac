"""Byte-pair encoding as a streaming transducer, and its incremental decoder.

Merging pairs by rank needs a whole word at hand.  The transducer gives the
same tokens while it reads: the encoding of a prefix ends in exactly one token,
and a token may follow another only if merging the two strings together yields
those same two tokens.  So one token per position describes the encoding of
every prefix.  No later symbol can move a token boundary that lies behind all
positions where a token could still begin, and those positions reach back by
the longest symbol that the merge list can form.  Tokens up to there are
emitted, and only the window behind them is held.

The tokenizer is a JSON file of the ``tokenizers`` library whose splitter drops
white space and whose words end in a marked symbol.  ``word`` below is a piece
of text after its splitter, in the byte-level alphabet.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tradedocs.llm.common import Memo, add_columns, raw_texts

#: Words and token pairs that one Python worker remembers.
REMEMBERED = 250_000
#: Symbols read between two looks for stable tokens.
STRIDE = 4096
#: The first combining character.  Texts of characters before it are composed already.
COMBINING = "\u0300"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class WordBpe:
    """Splits texts into the words of one tokenizer file, given as its JSON text, and remembers their ids."""

    def __init__(self, tokenizer_json: str, pieces: int = REMEMBERED):
        spec = json.loads(tokenizer_json)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # the same pattern for lower-cased ASCII texts, where the standard library is faster
        plain = self.pattern.pattern.replace(r"\p{L}", "a-z").replace(r"\p{N}", "0-9")
        self.plain = self.pattern if r"\p" in plain else re.compile(plain, re.ASCII)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.normalizer = Tokenizer.from_str(tokenizer_json).normalizer
        self.alphabet = "".join(byte_alphabet())
        self.words = Memo(self._word, REMEMBERED)
        self.packed = Memo(self._packed, pieces)

    def in_alphabet(self, word: str) -> str:
        """A word in the byte-level alphabet."""
        if word.isascii() and word.isprintable():
            return word
        return codecs.charmap_decode(word.encode(), "strict", self.alphabet)[0]

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens, in lower case."""
        if text.isascii():
            return self.plain.findall(text.lower())
        if max(text) >= COMBINING:
            return self.pattern.findall(self.normalizer.normalize_str(text))
        text = text.lower()  # all that the normalizer changes here, but for white space
        return [text] if text.isalpha() and max(text) < COMBINING else self.pattern.findall(text)

    def _word(self, word: str) -> bytes:
        """The ids of a word, 4 bytes each."""
        raise NotImplementedError

    def _packed(self, piece: bytes) -> bytes:
        """The ids of a piece of text without white space at its ends, 4 bytes each."""
        if piece.isalpha():  # of bytes, only A to Z are letters
            return self.words[piece.lower().decode()]
        text, ids = piece.decode(), []
        marked = self.cut and "<" in text
        for part in self.cut.split(text) if marked else (text,):
            if marked and part in self.special:
                ids.append(array("I", [self.special[part]]).tobytes())
                continue
            ids += map(self.words.__getitem__, self.split(part))
        return b"".join(ids)

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.packed.__getitem__, text.split()))


class StreamingBpe(WordBpe):
    """Encoder that reads words of any length in chunks."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocab = model["vocab"]
        self.ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
        self.lookahead = max((len((a + b).removesuffix(self.end)) for a, b in self.ranks), default=1)
        # the end of every token, and whether it is a token itself
        self.ends = {t[i:]: t[i:] in self.vocab for t in self.vocab for i in range(len(t.removesuffix(self.end)))}
        self.follows = Memo(self._follows, REMEMBERED)

    def merged(self, symbols: list[str]) -> list[str]:
        """Plain merging by rank, leftmost first; used on two tokens at a time."""
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (least := min(ranks)) < never:
            at = ranks.index(least)
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((symbols[at - 1], symbols[at]), never)
            if at < len(ranks):
                ranks[at] = rank((symbols[at], symbols[at + 1]), never)
        return symbols

    def _follows(self, pair: str) -> bool:
        """Whether the second of two tokens, parted by a space, may stand after the first.

        The first is empty at a word's start.
        """
        left, right = pair.split(" ")
        bare = right.removesuffix(self.end)
        symbols = [*left, *bare]
        if bare != right:
            symbols[-1] += self.end
        return self.merged(symbols) == [t for t in (left, right) if t]

    def tokens(self, chunks: Iterable[str]) -> Iterator[list[str]]:
        """Tokens of one word that arrives in chunks, emitted once they are stable."""
        window, last, size = "", [""], [0]  # last[i]: the final token of the encoding of window[:i]
        ends, follows, reach = self.ends, self.follows, self.lookahead

        def extend(upto: int, tail: str) -> None:
            for i in range(len(last), upto):
                for start in range(i - 1, -1, -1):
                    token = window[start:i] + tail if tail else window[start:i]
                    if (whole := ends.get(token)) and follows[last[start] + " " + token]:
                        last.append(token)
                        size.append(i - start)
                        break
                    if whole is None:  # no token ends like this, so no longer one does
                        break
                if len(last) == i:
                    raise ValueError(f"no token of the vocabulary ends at {window[:i][-reach:]!r}")

        def path(i: int) -> list[str]:
            found = []
            while i:
                found.append(last[i])
                i -= size[i]
            return found[::-1]

        for chunk in chunks:
            window += chunk
            extend(len(window), "")  # all but the last symbol, which may end the word
            at = len(last) - 1
            if at >= STRIDE:
                open_starts = set(range(at + 1 - reach, at + 1))
                while len(open_starts) > 1:
                    latest = max(open_starts)
                    open_starts.remove(latest)
                    open_starts.add(latest - size[latest])
                stable = open_starts.pop()
                if stable:
                    yield path(stable)
                    window, last, size = window[stable:], last[stable:], [0, *size[stable + 1 :]]
        if window:
            extend(len(window) + 1, self.end)
            yield path(len(window))

    def _word(self, word: str) -> bytes:
        word = self.in_alphabet(word)
        chunks = (word[i : i + STRIDE] for i in range(0, len(word), STRIDE))
        return array("I", [self.vocab[t] for stable in self.tokens(chunks) for t in stable]).tobytes()


class StreamingDecoder:
    """Turns packed ids of one tokenizer file into text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        names = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max(names.values()) + 1)
        for token, i in names.items():
            self.tokens[i] = token.encode()

    def decode(self, ids: bytes) -> bytes:
        """The text of packed ids in UTF-8: their tokens, with a space between two.

        Ids go through in blocks, and an incremental decoder holds back the bytes
        of a character until it is whole, replacing those that never become one.
        """
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for at in range(0, len(ids), 4 * STRIDE):
            block = np.frombuffer(ids[at : at + 4 * STRIDE], "<u4").tolist()
            out.append(state.decode((b" " if at else b"") + b" ".join(map(self.tokens.__getitem__, block))))
        return ("".join(out) + state.decode(b"", True)).encode()


@lru_cache(maxsize=2)
def load(tokenizer_json: str) -> StreamingBpe:
    """One codec per Python worker and tokenizer, as its tables take a while to build."""
    return StreamingBpe(tokenizer_json)


@lru_cache(maxsize=2)
def load_decoder(tokenizer_json: str) -> StreamingDecoder:
    return StreamingDecoder(tokenizer_json)


def encode_texts(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of every whole text.

    A null or empty text has no ids.  Texts of any length and repeated rows are
    encoded alike; an existing column named ``ids`` is replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        encode = load(tokenizer_json).encode
        return [pa.array(map(encode, raw_texts(batch.column(text))), pa.binary())]

    return add_columns(docs, [(ids, T.BinaryType())], compute)


def decode_ids(docs: DataFrame, tokenizer_json: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that packed token ids stand for; null ids give an empty text."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        decode = load_decoder(tokenizer_json).decode
        return [pa.array((decode(x.as_py() or b"") for x in batch.column(ids)), pa.binary()).cast(pa.string())]

    return add_columns(docs, [(text, T.StringType())], compute)
