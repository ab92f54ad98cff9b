"""Token ids in compressed files that can be read from any position.

Ids lie in blocks of 128 values. A block stores its minimum, the bit width that
holds nearly all differences from the minimum (a percentile of the widths
needed), the low bits of every difference packed at that width, and a list of
exceptions with the high bits of the few larger ones. An index holds the byte
at which each block starts. Blocks are the payload of Parquet rows, so Spark's
commit protocol decides which files count, on any file system it can write.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.text import gather
from linkpulse.llm.tokens import binaries, encoder, with_end
from linkpulse.llm.work import map_batches

BLOCK = 128
#: Share of a block's values that its width must hold.
PERCENTILE = 0.9
_HEAD = np.dtype([("low", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_EXCEPTION = np.dtype([("at", "u1"), ("high", "<u4")])


def _bit_lengths(x: np.ndarray) -> np.ndarray:
    return np.frexp(x.astype(np.float64))[1].astype(np.int64)


def pack_blocks(ids: np.ndarray, percentile: float = PERCENTILE) -> tuple[bytes, np.ndarray]:
    """Payload of all blocks and the byte where each starts; the last block is filled up with its last id."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return b"", np.empty(0, np.int64)
    values = np.concatenate([ids, np.full(n * BLOCK - len(ids), ids[-1])]).astype(np.uint32).reshape(n, BLOCK)
    low = values.min(axis=1)
    rest = values - low[:, None]
    nth = min(BLOCK - 1, int(np.ceil(percentile * BLOCK)) - 1)
    width = np.maximum(1, _bit_lengths(np.partition(rest, nth, axis=1)[:, nth]))
    high = rest >> width[:, None].astype(np.uint32)
    block, at = np.nonzero(high)
    exceptions = np.bincount(block, minlength=n)
    size = _HEAD.itemsize + width * BLOCK // 8 + exceptions * _EXCEPTION.itemsize
    starts = np.cumsum(size) - size
    out = np.empty(int(size.sum()), np.uint8)

    head = np.empty(n, _HEAD)
    head["low"], head["width"], head["exceptions"] = low, width, exceptions
    out[gather(starts, np.full(n, _HEAD.itemsize))] = head.view(np.uint8)
    for w in np.unique(width).tolist():
        some = np.flatnonzero(width == w)
        lanes = np.ascontiguousarray(rest[some].T).astype(np.uint64) & np.uint64((1 << w) - 1)
        words = np.zeros((BLOCK * w // 64, len(some)), np.uint64)
        for i in range(BLOCK):
            word, shift = divmod(i * w, 64)
            words[word] |= lanes[i] << np.uint64(shift)
            if shift + w > 64:
                words[word + 1] |= lanes[i] >> np.uint64(64 - shift)
        out[gather(starts[some] + _HEAD.itemsize, np.full(len(some), BLOCK * w // 8))] = \
            np.ascontiguousarray(words.T).view(np.uint8).ravel()
    large = np.empty(len(block), _EXCEPTION)
    large["at"], large["high"] = at, high[block, at]
    out[gather(starts + _HEAD.itemsize + width * BLOCK // 8, exceptions * _EXCEPTION.itemsize)] = large.view(np.uint8)
    return out.tobytes(), starts


def unpack_blocks(payload: bytes, starts: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids of the blocks that start at `starts`: all, or any run of them."""
    data, n = np.frombuffer(payload, np.uint8), len(starts)
    if not n:
        return np.empty(0, np.uint32)
    head = data[gather(starts, np.full(n, _HEAD.itemsize))].view(_HEAD)
    width, exceptions = head["width"].astype(np.int64), head["exceptions"].astype(np.int64)
    out = np.empty((n, BLOCK), np.uint32)
    for w in np.unique(width).tolist():
        some = np.flatnonzero(width == w)
        raw = data[gather(starts[some] + _HEAD.itemsize, np.full(len(some), BLOCK * w // 8))]
        words = np.ascontiguousarray(raw.view(np.uint64).reshape(len(some), -1).T)
        lanes = np.empty((BLOCK, len(some)), np.uint32)
        for i in range(BLOCK):
            word, shift = divmod(i * w, 64)
            value = words[word] >> np.uint64(shift)
            if shift + w > 64:
                value = value | words[word + 1] << np.uint64(64 - shift)
            lanes[i] = value & np.uint64((1 << w) - 1)
        out[some] = lanes.T
    large = data[gather(starts + _HEAD.itemsize + width * BLOCK // 8, exceptions * _EXCEPTION.itemsize)].view(_EXCEPTION)
    block = np.repeat(np.arange(n), exceptions)
    out[block, large["at"]] |= large["high"] << width[block].astype(np.uint32)
    return (out + head["low"][:, None]).ravel()[:n_ids]


_SEGMENT = ("part int, first_id long, doc_ids array<long>, doc_tokens array<long>, "
            "block_starts array<long>, payload binary")


def _write(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        enc = encoder(tokenizer)
        for batch in batches:
            for a, b, ids, starts in enc.batches(batch.column(1)):
                ids, starts = with_end(ids, starts, end_id)
                payload, blocks = pack_blocks(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                     pa.array([batch.column(0).slice(a, b - a).to_pylist()], pa.list_(pa.int64())),
                     pa.array([np.diff(starts)], pa.list_(pa.int64())), pa.array([blocks], pa.list_(pa.int64())),
                     pa.array([payload], pa.binary())],
                    ["part", "first_id", "doc_ids", "doc_tokens", "block_starts", "payload"])
                before += len(ids)

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 2,
                      part_bytes: int = 16 << 20) -> None:
    """Encodes every document and writes the ids, in ascending doc_id order, to the new folder `path`.

    Reads `doc_id` and `text`; other columns are ignored. `end_id` follows each
    document; a null or empty text is the end id alone. Repeated rows are written
    as often as they occur. `tokenizer` defaults to byte_bpe_50k.json in
    $TOKENIZER_DIR. Files hold consecutive ranges of doc_id of about `part_bytes`
    bytes of text; rows hold a few megabytes of text, or one longer document.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = docs.repartitionByRange(max(1, -(-total // part_bytes)), "doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, _write(tokenizer, end_id), _SEGMENT).write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            first, docs, counts, blocks, payload = (batch.column(i)[row] for i in range(1, 6))
            counts = np.asarray(counts.values, np.int64)
            starts = np.concatenate([[0], np.cumsum(counts)])
            ids = unpack_blocks(payload.as_py(), np.asarray(blocks.values, np.int64), int(starts[-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), batch.column(0)[row].as_py(), np.int32)), docs.values,
                 pa.array(first.as_py() + starts[:-1]), pa.array(counts), binaries(ids.astype(np.uint32), starts)],
                ["part", "doc_id", "in_part", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    files = spark.read.schema(_SEGMENT).parquet(path)
    # One row per file: where its ids start in the whole.
    sizes = files.groupBy("part").agg(
        F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size")).collect()
    before, bases = 0, []
    for part, size in sorted(sizes):
        bases.append((part, before))
        before += size
    base = spark.createDataFrame(bases, "part int, base long")
    return (map_batches(files, _read, "part int, doc_id long, in_part long, n_tokens long, ids binary")
            .join(F.broadcast(base), "part")
            .select("doc_id", (F.col("base") + F.col("in_part")).alias("start"), "n_tokens", "ids"))
