"""Token files that give any id without decoding a block.

Ids are split into 8-bit chunks, lowest first.  Level ``k`` holds chunk ``k`` of
every id that has one, a bitmap that marks which of those ids go on, and a rank
directory with the number of marks before every 512th bit.  Reading one id
takes one byte, and for each further chunk one rank and one byte.

A file is laid out as follows (integers are little-endian unless noted):

    magic "DAC1", then part, block, ids and texts as big-endian 64-bit integers
    keys of the texts (64-bit), first id of each text in the file (64-bit)
    per level: entries (64-bit), chunks, rank directory (32-bit each), bitmap
    a line feed
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import rows_of
from panelcast.llm.tokens import tokenize

MAGIC = b"DAC1"
FILE_IDS = 1 << 22  # a file is closed after the text that reaches this many ids
_HEAD = ">4sQQQQ"
_RANK_BITS = 512
_NULL_KEY = -(1 << 63)


def encode_ids(ids: np.ndarray) -> bytes:
    """The levels of an array of ids."""
    out, rest = [], ids.astype(np.uint32)
    while len(rest):
        chunk, rest = (rest & 255).astype(np.uint8), rest >> 8
        more = rest > 0
        bitmap = np.packbits(more, bitorder="little")
        bitmap = np.pad(bitmap, (0, -len(bitmap) % (_RANK_BITS // 8)))
        ones = np.bitwise_count(bitmap).reshape(-1, _RANK_BITS // 8).sum(axis=1)
        ranks = (np.cumsum(ones) - ones).astype("<u4")
        out += [struct.pack("<Q", len(chunk)), chunk.tobytes(), ranks.tobytes(), bitmap.tobytes()]
        rest = rest[more]
    return b"".join(out)


class TokenFile:
    """Read access to the bytes of one token file."""

    def __init__(self, content: bytes):
        magic, self.part, self.block, self.n_ids, n_texts = struct.unpack_from(_HEAD, content)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at = struct.calcsize(_HEAD)
        self.keys = np.frombuffer(content, "<i8", n_texts, at)
        self.starts = np.frombuffer(content, "<i8", n_texts, at + 8 * n_texts)
        at, self.levels = at + 16 * n_texts, []
        while at < len(content) - 1:
            (n,) = struct.unpack_from("<Q", content, at)
            directory = -(-n // _RANK_BITS)
            chunks = np.frombuffer(content, np.uint8, n, at + 8)
            ranks = np.frombuffer(content, "<u4", directory, at + 8 + n)
            bitmap = np.frombuffer(content, np.uint8, directory * _RANK_BITS // 8, at + 8 + n + 4 * directory)
            self.levels.append((chunks, ranks, bitmap))
            at += 8 + n + 4 * directory + len(bitmap)

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, from one byte and one rank per level."""
        if not 0 <= i < self.n_ids:
            raise IndexError(i)
        value = 0
        for level, (chunks, ranks, bitmap) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            begin = i // _RANK_BITS * (_RANK_BITS // 8)
            before = int(np.bitwise_count(bitmap[begin : i >> 3]).sum()) + int(bitmap[i >> 3] & ((1 << (i & 7)) - 1)).bit_count()
            i = int(ranks[i // _RANK_BITS]) + before
        return value

    def ids(self) -> np.ndarray:
        """All ids of the file."""
        out = np.zeros(self.n_ids, np.uint32)
        at = np.arange(self.n_ids)
        for level, (chunks, _, bitmap) in enumerate(self.levels):
            out[at] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            at = at[np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)]
        return out


def _files(key: str, file_ids: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        keys, held, n = [], [], 0

        def close() -> pa.RecordBatch:
            sizes = np.array([len(h) // 4 for h in held], "<i8")
            body = np.array([_NULL_KEY if k is None else k for k in keys], "<i8").tobytes() + (np.cumsum(sizes) - sizes).astype("<i8").tobytes()
            content = struct.pack(_HEAD, MAGIC, part, block, n, len(keys)) + body + encode_ids(np.frombuffer(b"".join(held), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

        for batch in batches:
            for k, ids in zip(batch.column(key).to_pylist(), batch.column("ids").to_pylist()):
                keys.append(k)
                held.append(ids)
                n += len(ids) // 4
                if n >= file_ids:
                    yield close()
                    keys, held, n, block = [], [], 0, block + 1
        if keys:
            yield close()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text", file_ids: int = FILE_IDS) -> None:
    """Write the ids of all texts, each closed by ``end_id``, in ascending order of an integer key.

    Null texts give ``end_id`` alone; null keys come first.  Other columns are ignored.
    """
    ordered = docs.select(F.col(key).cast("long").alias(key), text).repartitionByRange(key).sortWithinPartitions(key)
    files = tokenize(ordered, tokenizer, end_id, key, text, _files(key, file_ids), "content binary")
    files.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows_of(batches, 1):
        file, before = TokenFile(batch.column("content")[0].as_py()), batch.column("before")[0].as_py()
        ids, ends = file.ids().astype("<u4").tobytes(), [*file.starts[1:].tolist(), file.n_ids]
        starts = file.starts.tolist()
        for i in range(0, len(starts), 4096):
            part = slice(i, i + 4096)
            keys = pa.array(file.keys[part], mask=file.keys[part] == _NULL_KEY)
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(file.starts[part] + before), pa.array([ids[4 * a : 4 * b] for a, b in zip(starts[part], ends[part])], pa.binary())],
                ["key", "start", "ids"],
            )


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """``key``, ``start`` (ids of all texts before it) and ``ids`` of every text in the files."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    number = lambda at: F.conv(F.hex(F.substring("content", at, 8)), 16, 10).cast("long")
    heads = files.select("path", number(5).alias("part"), number(13).alias("block"), number(21).alias("n"))
    parts = heads.groupBy("part").agg(F.sum("n").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    places = heads.join(parts, "part").select("path", (F.col("offset") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("before"))
    # One row per file of millions of ids: the table is a hundred thousand times smaller than the files.
    return files.join(F.broadcast(places), "path").select("content", "before").mapInArrow(_texts, "key long, start long, ids binary").withColumnRenamed("key", key)
