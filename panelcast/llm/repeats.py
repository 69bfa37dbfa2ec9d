"""Remove passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else in the corpus.  The search has three steps:

1. Every window of ``length`` bytes is ruled by one of its anchors (see
   :mod:`panelcast.llm.suffixes`).  Anchors that occur once are dropped, so
   text without repeats ends here.
2. The stretches ruled by one anchor are collapsed when they are equal.  What
   is left of each anchor goes to one shard, and shards sort their suffixes by
   induction; neighbours with a common prefix of ``length`` bytes are repeats.
3. The repeated spans return to their texts, which are cut once.

An anchor with very many different stretches (a passage that a third of all
texts quote) is too large for one shard.  Its windows are counted by digest
instead, which gives the same answer and combines before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import row_key, text_bytes, texts
from panelcast.llm.suffixes import RollingHash, repeated_starts, ruled_windows
from panelcast.session import materialize

SHARD_BYTES = 1 << 18  # text sorted at once; an anchor is never split
MOST_STRETCHES = 4096  # different stretches of an anchor that one shard takes
_SIZE_BITS = 16


def _stretches(length: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column("text"))
            anchor, whole, text, start, size = ruled_windows(data, ends, length)
            row, scope = (batch.column(c).to_numpy()[text] if len(text) else np.empty(0, np.int64) for c in ("row", "scope"))
            yield pa.RecordBatch.from_arrays(
                [anchor.view(np.int64) ^ scope, whole.view(np.int64), row, start << _SIZE_BITS | size], ["anchor", "whole", "row", "at"]
            )

    return run


def _cut_out(length: int):
    """The bytes of each stretch asked for, taken from its text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, row, wanted in zip(texts(batch.column("text")), batch.column("row").to_pylist(), batch.column("wanted")):
                wanted = wanted.values
                at = wanted.field("at").to_numpy()
                start = (at >> _SIZE_BITS).tolist()
                stop = ((at >> _SIZE_BITS) + (at & ((1 << _SIZE_BITS) - 1)) + length - 1).tolist()
                yield pa.RecordBatch.from_arrays(
                    [wanted.field("anchor"), pa.array([row] * len(at), pa.int64()), wanted.field("at"), pa.array([text[i:j] for i, j in zip(start, stop)], pa.binary())],
                    ["anchor", "row", "at", "piece"],
                )

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the small batches of single texts, so that each costs no transfer of its own."""
    while held := list(islice(batches, 256)):
        yield pa.concat_batches(held)


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edge[::2], edge[1::2]


def _order_shards(length: int):
    def spans(pieces: list[bytes], row: list[int], at: list[int]) -> pa.RecordBatch:
        at = np.array(at, np.int64)
        begin, out = at >> _SIZE_BITS, ([], [], [])
        for i, flags in enumerate(repeated_starts(pieces, at & ((1 << _SIZE_BITS) - 1), length)):
            if flags.any():
                lo, hi = runs(flags)
                out[0].extend([row[i]] * len(lo))
                out[1].extend((lo + begin[i]).tolist())
                out[2].extend((hi + begin[i] + length - 1).tolist())
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in out], ["row", "start", "stop"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, rows, ats, held, last = [], [], [], 0, None
        for batch in batches:
            for anchor, row, at, piece in zip(*(batch.column(c).to_pylist() for c in ("anchor", "row", "at", "piece"))):
                if anchor != last and held >= SHARD_BYTES:
                    yield spans(pieces, rows, ats)
                    pieces, rows, ats, held = [], [], [], 0
                pieces.append(piece)
                rows.append(row)
                ats.append(at)
                held, last = held + len(piece), anchor
        if pieces:
            yield spans(pieces, rows, ats)

    return run


def _digests(length: int):
    """Two 64-bit digests of every window of the stretches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, row, at, piece in zip(*(batch.column(c).to_pylist() for c in ("anchor", "row", "at", "piece"))):
                n, data = at & ((1 << _SIZE_BITS) - 1), np.frombuffer(piece, np.uint8)
                one, half = RollingHash(data), length // 2
                yield pa.RecordBatch.from_arrays(
                    [np.full(n, anchor), one(slice(0, n), slice(length, length + n)).view(np.int64), one(slice(0, n), slice(half, half + n)).view(np.int64), np.full(n, row), (at >> _SIZE_BITS) + np.arange(n)],
                    ["anchor", "digest", "half", "row", "start"],
                )

    return run


def inside(text: bytes, start: int, stop: int, whole: str) -> tuple[int, int]:
    """The span without characters, or words, that it would split."""
    if whole == "characters":
        splits = lambda i: i < len(text) and text[i] & 0xC0 == 0x80
    else:
        splits = lambda i: 0 < i < len(text) and not text[i - 1 : i].isspace() and not text[i : i + 1].isspace()
    while start < stop and splits(start):
        start += 1
    while start < stop and splits(stop):
        stop -= 1
    return start, stop


def _cut(batches: Iterable[pa.RecordBatch], names: list[str], whole: str | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans = [], [], []
        for text, found in zip(texts(batch.column("text")), batch.column("found").to_pylist()):
            merged: list[list[int]] = []
            for start, stop in sorted((s["start"], s["stop"]) for s in found or []):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            if whole:
                merged = [[i, j] for i, j in (inside(text, *span, whole) for span in merged) if j > i]
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2])) if merged else text)
            removed.append(len(text) - len(kept[-1]))
            spans.append([{"start": i, "stop": j} for i, j in merged])
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(f"_{i}") for i in range(len(names))), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, span)],
            [*names, "kept", "n_removed", "spans"],
        )


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200, scope: str | None = None, carry: Sequence[str] = (), whole: str | None = None, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that also starts elsewhere.

    Returns one row per input row: ``key``, the columns of ``carry``, ``kept`` (the
    remaining bytes), ``n_removed`` and ``spans`` (the removed byte ranges, merged
    and in order).  With ``scope``, a column, only texts of equal scope are held
    against each other.  ``whole`` is "characters" or "words" to leave those that a
    span would split; ``kept`` is then valid UTF-8.
    A null text counts as empty.  Rows equal in key and text are copies of each
    other, so all their text goes.  Texts shorter than ``length`` stay whole.
  
    Columns not carried are ignored.
    """
    carried = [key, *(c for c in carry if c != key)]
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    within = F.lit(0).cast("long") if scope is None else F.xxhash64(scope)
    docs = docs.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(carried)), F.coalesce(F.col(text), F.lit("").cast(docs.schema[text].dataType)).alias("text"), within.alias("scope"))
    docs = docs.withColumn("row", row_key("_0", "text", "scope"))
    found = docs.select("row", "scope", "text").mapInArrow(_stretches(length), "anchor long, whole long, row long, at long")
    repeated = (
        found.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high"))
        .filter("n > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("mixed"))
    )
    hits = materialize(found.join(materialize(repeated, "anchors"), "anchor"), "stretches")
    mixed = hits.filter("mixed")
    kinds = materialize(
        mixed.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "at")).alias("first")), "kinds"
    )
    wanted = kinds.groupBy(F.col("first.row").alias("row")).agg(F.collect_list(F.struct("anchor", "first.at")).alias("wanted"))
    pieces = docs.join(wanted, "row").mapInArrow(lambda b: _merged(_cut_out(length)(b)), "anchor long, row long, at long, piece binary")

    crowded = kinds.groupBy("anchor").count().filter(F.col("count") > most_stretches).select("anchor")
    spans = [
        hits.filter("not mixed").select("row", "at"),
        mixed.join(kinds.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi").select("row", "at"),
    ]
    start = F.shiftright("at", _SIZE_BITS)
    covered = spans[0].unionAll(spans[1]).select("row", start.alias("start"), (start + F.col("at").bitwiseAND((1 << _SIZE_BITS) - 1) + length - 1).alias("stop"))
    small = pieces
    if not crowded.isEmpty():
        small = pieces.join(crowded, "anchor", "left_anti")
        windows = pieces.join(crowded, "anchor", "left_semi").mapInArrow(lambda b: _merged(_digests(length)(b)), "anchor long, digest long, half long, row long, start long")
        often = windows.groupBy("anchor", "digest", "half").count().filter("count > 1").drop("count")
        covered = covered.unionAll(windows.join(often, ["anchor", "digest", "half"]).select("row", "start", (F.col("start") + length).alias("stop")))
    sharded = small.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_order_shards(length), "row long, start long, stop long")
    per_row = covered.unionAll(sharded).groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("found"))
    return docs.join(per_row, "row", "left").mapInArrow(
        lambda b: _cut(b, carried, whole), f"{types}, kept binary, n_removed long, spans array<struct<start: long, stop: long>>"
    )
