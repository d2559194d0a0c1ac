"""Chat conversations as token ids with a loss mask.

Each turn is assembled from segments that are encoded apart: its role, a line
break and its text.  Reserved ids, which no text can encode to, mark where turns
begin and end.  Prefix sums over the segments' lengths give the span that counts
for the loss.  The same turn can be shown as text; control strings inside a text
are then escaped, so that only the template's own marks read as marks.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tradedocs.llm.common import add_columns, raw_texts
from tradedocs.llm.streaming_bpe import byte_alphabet

#: The template's control strings; those of a trained role differ from the others'.
MARKS = ("[INST]", "[/INST]", "<s>", "</s>")
LEARNT_ROLE = "assistant"

_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?(?:s>|INST\]))")


def escape(text: str) -> str:
    """``text`` with a backslash inside each control string, and one more where some are already."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


class ChatCodec:
    """Assembles and takes apart turns for one lossless byte-level tokenizer file."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        spec = json.loads(tokenizer_json)
        names = spec["model"]["vocab"]
        byte = {c: b for b, c in enumerate(byte_alphabet())}
        self.first_mark = 1 + max([*names.values(), *(t["id"] for t in spec["added_tokens"])])
        self.bytes = [b""] * self.first_mark
        for token, i in names.items():
            self.bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.line_break = self.ids("\n")

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def assemble(self, role: str, text: str) -> tuple[bytes, int, int, str]:
        """Packed ids, the span of them under the loss mask, and the turn as text."""
        mark = 2 * (role == LEARNT_ROLE)
        role, text = escape(role), escape(text)
        segments = [[self.first_mark + mark], self.ids(role), self.line_break, self.ids(text), [self.first_mark + mark + 1]]
        ends = list(accumulate(map(len, segments)))
        ids = np.array([i for s in segments for i in s], "<u4").tobytes()
        span = (ends[2], ends[3]) if mark else (0, 0)
        return ids, *span, f"{MARKS[mark]}{role}\n{text}{MARKS[mark + 1]}"

    def text(self, ids: np.ndarray) -> str:
        return unescape(b"".join(map(self.bytes.__getitem__, ids.tolist())).decode())

    def take_apart(self, ids: np.ndarray) -> tuple[str, str]:
        """The role and text of a turn, from its ids alone."""
        role, _, text = b"".join(map(self.bytes.__getitem__, ids[1:-1].tolist())).decode().partition("\n")
        return unescape(role), unescape(text)


@lru_cache(maxsize=2)
def load(tokenizer_json: str) -> ChatCodec:
    """One codec per Python worker and tokenizer, as its tables take a while to build."""
    return ChatCodec(tokenizer_json)


def format_turns(turns: DataFrame, tokenizer_json: str, role: str = "role", text: str = "text") -> DataFrame:
    """``turns`` with ``token_ids`` (packed), ``loss_start``, ``loss_end`` (ids of the turn) and ``formatted``.

    A null role or text is empty.  A role that holds a line break reads back cut there.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        codec = load(tokenizer_json)
        rows = [
            codec.assemble(r.decode(), t.decode())
            for r, t in zip(raw_texts(batch.column(role)), raw_texts(batch.column(text)))
        ]
        types = (pa.binary(), pa.int32(), pa.int32(), pa.string())
        return [pa.array(column, t) for column, t in zip(zip(*rows), types)]

    fields = [("token_ids", T.BinaryType()), ("loss_start", T.IntegerType()), ("loss_end", T.IntegerType()), ("formatted", T.StringType())]
    return add_columns(turns, fields, compute)


def conversation_digests(formatted: DataFrame, tokenizer_json: str) -> DataFrame:
    """Read formatted turns back and sum up each conversation, in order of ``turn``.

    Turns stream through in order, so a conversation of any length takes constant
    memory.  Equal turn numbers are ordered by their ids; a null number comes first.

    Columns: conv_id, n_turns, turns_sha256 (role and text, a line break after each),
    loss_chars and loss_sha256 (all text under the loss mask), formatted_chars.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, conv, state = load(tokenizer_json), None, None
        done: list[tuple] = []
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def close() -> None:
            if state:
                n, turns, chars, loss, shown = state
                done.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), shown))

        def flush() -> pa.RecordBatch:
            types = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

        for batch in batches:
            for at, packed, start, end, shown in zip(*(column.to_pylist() for column in batch.columns)):
                if at != conv or state is None:
                    close()
                    conv, state = at, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = np.frombuffer(packed, "<u4")
                role, text = codec.take_apart(ids)
                learnt = codec.text(ids[start:end])
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learnt)
                state[3].update(learnt.encode())
                state[4] += shown
            if done:
                yield flush()
                done.clear()
        close()
        if done:
            yield flush()

    rows = formatted.select(
        "conv_id", "turn", "token_ids", "loss_start", "loss_end", F.length("formatted").alias("shown")
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "token_ids")
    return ordered.select("conv_id", "token_ids", "loss_start", "loss_end", "shown").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
