"""Packs tokenised documents into sequences along a space-filling curve.

A document's token ids are hashed into a vector, the vector is projected to
three dimensions, and the point's position on a Hilbert curve is the sort key.
Documents close on the curve use similar tokens, so a sequence holds related
texts. Sequences are filled to the last id: a document that doesn't fit is cut
and goes on in the next one, and only the last sequence of each range of the
curve ends in padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.tokens import binaries, encoder, with_end
from linkpulse.llm.work import map_batches, stored

DIMENSIONS, BITS = 3, 16
#: Range of the projected coordinates: beyond it, points lie on the edge of the cube.
_REACH = 1.0
_WIDTH = 1 << 18  # hashed token ids


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the Hilbert curve of integer points, given as (points, dimensions) below 2**bits.

    Walks from the coarsest to the finest bit. In each step the cell's place in
    the current orientation (a Gray code) gives the next digit of the key, and
    the axes are reflected or swapped for the sub-cube.
    """
    axes = [points[:, d].astype(np.int64) for d in range(points.shape[1])]
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for d, axis in enumerate(axes):
            upper = (axis & bit) != 0
            swap = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(upper, axes[0] ^ below, axes[0] ^ swap)
            if d:
                axes[d] = axis ^ swap
    for d in range(1, len(axes)):
        axes[d] = axes[d] ^ axes[d - 1]
    flip = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    key = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = (key << 1) | (((axis ^ flip) >> level) & 1)
    return key


def projection(n_ids: int, seed: int = 7) -> np.ndarray:
    """Coordinates of each token id, by hash: the same random signs in every task."""
    signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (DIMENSIONS, _WIDTH))
    slots = (np.arange(n_ids, dtype=np.uint64) * np.uint64(0x9E3779B1) >> np.uint64(7)) % np.uint64(_WIDTH)
    return np.ascontiguousarray(signs[:, slots])


def curve_keys(ids: np.ndarray, starts: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Hilbert key of each document's mean token direction."""
    sums = np.stack([np.add.reduceat(axis[ids], starts[:-1]) for axis in signs], 1)
    cells = (sums / np.diff(starts)[:, None] / _REACH + 1) / 2 * (1 << BITS)
    return hilbert_key(np.clip(cells, 0, (1 << BITS) - 1).astype(np.int64))


def tokenised(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, curve key, number of ids and the ids (little-endian, 2 or 4 bytes each) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(tokenizer)
        signs = projection(max(enc.tokenizer.get_vocab_size(), end_id + 1))
        kind = np.uint16 if enc.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else np.uint32
        for batch in batches:
            for a, b, ids, starts in enc.batches(batch.column(1)):
                ids, starts = with_end(ids, starts, end_id)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(curve_keys(ids, starts, signs)),
                     pa.array(np.diff(starts)), binaries(ids.astype(kind), starts)],
                    ["doc_id", "curve_key", "n_ids", "packed"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), run,
                       "doc_id long, curve_key long, n_ids long, packed binary")


def _fill(length: int):
    """Cuts documents, in the order they come, at every `length` ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, at = TaskContext.get().partitionId() << 40, 0
        for batch in (whole.slice(i, 1_000) for whole in batches for i in range(0, whole.num_rows, 1_000)):
            sizes = np.asarray(batch.column("n_ids"))
            ends = at + np.cumsum(sizes)
            begins = ends - sizes
            cuts = (ends - 1) // length - begins // length + 1
            doc = np.repeat(np.arange(len(sizes)), cuts)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
            sequence = begins[doc] // length + nth
            start = np.maximum(begins[doc], sequence * length)
            stop = np.minimum(ends[doc], (sequence + 1) * length)
            packed = batch.column("packed")
            width = len(packed[0].as_buffer()) // int(sizes[0])
            ids = np.frombuffer(b"".join(packed.to_pylist()), np.uint16 if width == 2 else np.uint32).astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(start - begins[doc]), pa.array(stop - start),
                 pa.array(sizes[doc]), pa.array(base + sequence), pa.array(start - sequence * length),
                 binaries(ids, np.append(start, ends[-1]) - at)],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            at = int(ends[-1])

    return run


def pack(docs: DataFrame, tokenizer: str | None = None, length: int = 2048, end_id: int = 1,
         range_ids: int = 6_000_000) -> DataFrame:
    """One row per piece of a document in a sequence of `length` ids.

    Reads `doc_id` and `text`; other columns are ignored. Columns: doc_id, start
    (ids of the document before the piece), length, doc_tokens, sequence_id,
    offset (place in the sequence) and ids (little-endian unsigned 32-bit).

    `tokenizer` is the path of a tokenizer file (default: word_bpe_49k.json in
    $TOKENIZER_DIR). A null or empty text is the end id alone. Repeated rows are
    packed as often as they occur, ties on the curve go by doc_id, and an empty
    table gives no rows. About `range_ids` ids make one range of the curve,
    which one task packs; each range leaves at most one sequence part empty.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = stored(tokenised(docs, tokenizer, end_id), "tokenised")
    total = tokens.agg(F.sum("n_ids")).first()[0] or 0
    curve = (tokens.repartitionByRange(max(1, -(-total // range_ids)), "curve_key", "doc_id")
             .sortWithinPartitions("curve_key", "doc_id"))
    return map_batches(curve, _fill(length), "doc_id long, start long, length long, doc_tokens long, "
                                             "sequence_id long, offset long, ids binary")
