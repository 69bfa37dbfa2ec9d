"""Pack token streams into fixed-length training sequences without padding between texts.

All texts are laid end to end and the stream is cut every ``length`` ids.  Two
passes find where each text lies: the first writes the ids once with their
place inside their partition, the second adds up the partitions' totals and
cuts.  Nothing is shuffled; only one total per partition is gathered.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import rows_of
from panelcast.llm.tokens import tokenize
from panelcast.session import materialize


def _placed(key: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = pa.compute.binary_length(batch.column("ids")).to_numpy().astype(np.int64) // 4
            ends = place + np.cumsum(n)
            small = [np.frombuffer(i, "<u4") for i in batch.column("ids").to_pylist()]
            wide = any(len(i) and i.max() > 0xFFFF for i in small)
            ids = pa.array([i.tobytes() if wide else i.astype("<u2").tobytes() for i in small], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), part)), pa.array(ends - n), pa.array(n), batch.column(key), ids], ["part", "place", "n", key, "ids"]
            )
            place = int(ends[-1]) if len(ends) else place

    return run


def _pieces(key: str, length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows_of(batches, 1024):
            row, start, size, at, ids = [], [], [], [], []
            for i, (begin, n, raw) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("begin", "n", "ids")))):
                whole = np.frombuffer(raw, "<u4" if len(raw) == 4 * n else "<u2").astype("<u4").tobytes()
                cuts = [0, *range(length - begin % length, n, length), n]
                for lo, hi in zip(cuts, cuts[1:]):
                    if hi > lo:
                        row.append(i)
                        start.append(lo)
                        size.append(hi - lo)
                        at.append(begin + lo)
                        ids.append(whole[4 * lo : 4 * hi])
            at = np.array(at, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(key).take(pa.array(row, pa.int64())), pa.array(start, pa.int64()), pa.array(size, pa.int64()),
                 batch.column("n").take(pa.array(row, pa.int64())), pa.array(at // length), pa.array(at % length), pa.array(ids, pa.binary())],
                [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    return run


def pack_sequences(docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of texts that fill sequences of ``length`` ids, in table order.

    Every text gives its ids and ``end_id``; a null or empty one gives ``end_id``
    alone.  Returns one row per piece: ``key``, ``start`` (ids of its text before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence
    and ``ids`` (little-endian unsigned 32-bit).  A text that crosses a cut has
    a piece in each sequence.  All sequences are full except the last.
    """
    kind = docs.schema[key].dataType.simpleString()
    columns = f"part long, place long, n long, `{key}` {kind}, ids binary"
    placed = materialize(tokenize(docs, tokenizer, end_id, key, text, _placed(key), columns), "token-ids")
    totals = placed.groupBy("part").agg(F.sum("n").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    # One row per partition of the first pass: a million partitions are 16 MB.
    placed = placed.join(F.broadcast(offsets), "part").select(key, (F.col("offset") + F.col("place")).alias("begin"), "n", "ids")
    return placed.mapInArrow(
        _pieces(key, length), f"`{key}` {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
