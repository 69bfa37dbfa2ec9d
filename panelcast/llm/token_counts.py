"""Count the tokens of each document in flat token files that have no index.

A flat file is a run of little-endian ids of 2 or 4 bytes in which an end id closes each
document.  Files are cut into blocks, every block is searched for the end id at
once, and a prefix scan over the blocks of a file carries the open document and
the number of documents so far from one block to the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 20
FILE_BYTES = 8 << 20


def flat_contents(end_id: int, width: int = 2, file_bytes: int = FILE_BYTES) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn batches of ``ids`` (32-bit) into contents of flat files, each text closed by ``end_id``.

    Ids take ``width`` bytes, 2 or 4; one that does not fit stops the job.  A file
    is closed once it has ``file_bytes``.  A null text has only the end id.
    """
    kind, end = f"<u{width}", np.array([end_id]).astype(f"<u{width}").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = bytearray()
        for batch in batches:
            for raw in batch.column("ids").to_pylist():
                text = np.frombuffer(raw or b"", "<u4")
                if len(text) and int(text.max()) >> 8 * width:
                    raise ValueError(f"an id needs more than {width} bytes")
                held += text.astype(kind).tobytes() + end
                if len(held) >= file_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([bytes(held)], pa.binary())], ["content"])
                    held.clear()
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([bytes(held)], pa.binary())], ["content"])

    return run


def write_flat_files(contents: DataFrame, path: str) -> None:
    """Write each ``content`` as a file.  It ends in a line break, which is less than an id and so ignored."""
    contents.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def _ends(end_id: int, width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for begin, last, raw in zip(*(batch.column(c).to_pylist() for c in ("begin", "last", "ids"))):
                ids = np.frombuffer(raw, f"<u{width}", len(raw) // width)
                ends = np.flatnonzero(ids == end_id)
                if last and len(ids) and ids[-1] != end_id:  # the file stops inside a document
                    ends = np.append(ends, len(ids))
                found.append(ends + begin)
            yield pa.RecordBatch.from_arrays([batch.column("file"), batch.column("begin"), pa.array(found, pa.list_(pa.int64()))], ["file", "begin", "ends"])

    return run


def count_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """One row per document: ``file``, ``document`` (its number in the file, from 0),
    ``start`` (its first place) and ``n_tokens``, without the end id.

    Ids take ``width`` bytes.  A document that the file cuts off counts with what is there.  Empty files
    have no documents.
    """
    size = width * block_ids
    files = spark.read.format("binaryFile").load(path).withColumn("length", F.expr(f"length - length % {width}")).filter("length > 0")
    block = F.explode(F.sequence(F.lit(0), F.expr(f"(length - 1) div {size}"))).alias("block")
    blocks = files.select(F.col("path").alias("file"), "length", "content", block).select(
        "file", (F.col("block") * block_ids).alias("begin"), (F.col("length") <= (F.col("block") + 1) * size).alias("last"),
        F.expr(f"substring(content, int(block * {size} + 1), {size})").alias("ids"),
    )
    ends = blocks.mapInArrow(_ends(end_id, width), "file string, begin long, ends array<long>")
    before = Window.partitionBy("file").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    stitched = ends.select(
        "file", "ends",
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)).alias("open"),
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"),
    )
    each = stitched.select("file", "earlier", F.posexplode(F.arrays_zip("ends", F.expr("slice(concat(array(open), ends), 1, size(ends))").alias("after"))).alias("i", "d"))
    start = F.col("d.after") + 1
    return each.select("file", (F.col("earlier") + F.col("i")).alias("document"), start.alias("start"), (F.col("d.ends") - start).alias("n_tokens"))
