"""Formats conversations for training, with a loss mask aligned to token offsets.

A conversation is rendered whole, encoded once with character offsets, and the
sorted spans of the assistant's texts are intersected with the token spans by
binary search. Control strings inside texts are escaped reversibly, so they
can't open or close a turn.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkpulse.llm.work import map_batches

START, END = "<|im_start|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)

FORMATTED = ("conv_id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, "
             "loss_mask array<boolean>, loss_spans array<struct<start: int, end: int>>")
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long")


def escape(text: str) -> str:
    r"""Puts one more backslash between every `<` and `|` that only backslashes separate."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role fills one line, so its line breaks are escaped too."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def render(turns: list[tuple[str, str]], learn: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation, and the spans of the texts whose role is `learn`."""
    out, at, spans = [], 0, []
    for role, text in turns:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == learn:
            spans.append((at + len(head), at + len(head) + len(body)))
        out += [head, body, f"{END}\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), spans


def tokens_under(spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the tokens that share a character with a span; spans and tokens are sorted."""
    mask = np.zeros(len(starts) + 1, np.int64)
    bounds = np.array(spans, np.int64).reshape(-1, 2)
    bounds = bounds[bounds[:, 1] > bounds[:, 0]]
    np.add.at(mask, np.searchsorted(ends, bounds[:, 0], side="right"), 1)
    np.add.at(mask, np.searchsorted(starts, bounds[:, 1], side="left"), -1)
    return np.cumsum(mask[:-1]) > 0


def text_under(formatted: str, spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray,
               mask: np.ndarray) -> str:
    """The text that masked tokens cover inside the spans, each character once, unescaped."""
    starts, ends = starts[mask], ends[mask]
    out = []
    for a, b in spans:
        i, j = np.searchsorted(ends, a, side="right"), np.searchsorted(starts, b, side="left")
        at, got = a, []
        for s, e in zip(starts[i:j].tolist(), ends[i:j].tolist(), strict=True):
            got.append(formatted[max(s, at):min(e, b)])
            at = max(at, min(e, b))
        out.append(unescape("".join(got)))
    return "".join(out)


_tokenizers: dict[str, Tokenizer] = {}


def _format(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _tokenizers:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            _tokenizers[tokenizer] = Tokenizer.from_file(tokenizer)
            _tokenizers[tokenizer].encode_special_tokens = True
        types = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())),
                           ("token_starts", pa.list_(pa.int32())), ("token_ends", pa.list_(pa.int32())),
                           ("loss_mask", pa.list_(pa.bool_())),
                           ("loss_spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for batch in batches:
            for row in range(batch.num_rows):
                turns = [(t["role"] or "", t["text"] or "") for t in batch.column(1)[row].as_py()]
                text, spans = render(turns)
                encoded = _tokenizers[tokenizer].encode(text, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
                mask = tokens_under(spans, offsets[:, 0], offsets[:, 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column(0)[row].as_py()], types.field(0).type), pa.array([text], types.field(1).type),
                    pa.array([encoded.ids], types.field(2).type), pa.array([offsets[:, 0]], types.field(3).type),
                    pa.array([offsets[:, 1]], types.field(4).type), pa.array([mask], types.field(5).type),
                    pa.array([[{"start": a, "end": b} for a, b in spans]], types.field(6).type)], schema=types)

    return run


def format_conversations(rows: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per conversation: the text, its token ids and offsets, and which tokens carry loss.

    Reads `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns go
    by number, nulls first, and ties by role and text; repeated rows are turns of
    their own. A null role or text counts as empty. Loss lies on the assistant's
    texts. A token that also covers template characters is masked in; `loss_spans`
    says which characters count. An empty table gives no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    turns = rows.select(F.col("conv_id").cast("long"), F.struct(
        F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    return map_batches(whole, _format(tokenizer), FORMATTED)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in range(batch.num_rows):
            conv, text, _, starts, ends, mask, spans = (batch.column(i)[row] for i in range(7))
            text, spans = text.as_py(), [(s["start"], s["end"]) for s in spans.as_py()]
            turns = [f"{unescape_role(m[1])}\n{unescape(m[2])}\n" for m in _TURN.finditer(text)]
            learned = text_under(text, spans, np.asarray(starts.values), np.asarray(ends.values),
                                 np.array(mask.as_py(), bool))
            out.append((conv.as_py(), len(turns), _digest("".join(turns)), len(learned), _digest(learned), len(text)))
        names = [c.split()[0] for c in READ_BACK.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([x[i] for x in out], kind) for i, kind in enumerate(types)], names)


def read_back(formatted: DataFrame) -> DataFrame:
    """Turns and learned text recovered from formatted conversations, as counts and SHA-256 digests."""
    return map_batches(formatted, _read, READ_BACK)
