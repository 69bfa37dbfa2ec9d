"""Find and remove benchmark passages in training texts.

Windows of consecutive words of every benchmark item go to the tasks as a hash
set.  Each text is scanned once: window hashes are looked up in a bitmap, and
candidates are compared word by word.  A benchmark larger than
``BLOCK_CHARS`` is sent in blocks, each scanned against all texts, so what is
broadcast stays bounded.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import row_key, texts
from panelcast.session import materialize

BLOCK_CHARS = 32_000_000
_BITMAP_BITS = 22
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_KEPT = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORD = re.compile(rb"[^ ]+")


def words_of(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other non-ASCII characters, with A-Z in lower case."""
    return text.translate(_KEPT).split()


def _window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = total * _MULTIPLIER + hashes[i : i + len(total)]
    return total ^ (total >> np.uint64(29))


class Windows:
    """The word windows of benchmark items, ready to be found in texts."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], size: int):
        self.sizes: dict[int, tuple[np.ndarray, dict[int, dict[tuple, set]]]] = {}
        grouped = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
        for name, text in items:
            if words := words_of(text):
                n = min(size, len(words))
                for i, h in enumerate(_window_hashes(self._hashes(words), n).tolist()):
                    grouped[n][h][tuple(words[i : i + n])].add(name)
        for n, table in grouped.items():
            bitmap = np.zeros(1 << _BITMAP_BITS, bool)
            bitmap[np.array(list(table), np.uint64) >> np.uint64(64 - _BITMAP_BITS)] = True
            self.sizes[n] = bitmap, {h: dict(found) for h, found in table.items()}

    @staticmethod
    def _hashes(words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)

    def find(self, words: list[bytes]) -> tuple[np.ndarray | None, set]:
        """Which words lie in a known window, if any does, and the items hit."""
        hit, names, hashes = None, set(), self._hashes(words)
        for n, (bitmap, table) in self.sizes.items():
            if len(words) < n:
                continue
            found = _window_hashes(hashes, n)
            for i in np.flatnonzero(bitmap[found >> np.uint64(64 - _BITMAP_BITS)]).tolist():
                items = table.get(int(found[i]), {}).get(tuple(words[i : i + n]))
                if items:
                    hit = np.zeros(len(words), bool) if hit is None else hit
                    hit[i : i + n] = True
                    names |= items
        return hit, names


def _spans(text: bytes, hit: np.ndarray) -> list[dict]:
    """Byte ranges of the runs of hit words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))).tolist()
    at = [m.span() for m in _WORD.finditer(text.translate(_KEPT))]
    return [{"start": at[i][0], "stop": at[j - 1][1]} for i, j in zip(edges[::2], edges[1::2])]


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))


def _scan(items: list[tuple[str | None, bytes]], size: int, carried: list[str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(items, size)
        for batch in batches:
            n_words, n_hit, names, spans = [], [], [], []
            for text in texts(batch.column("_scanned")):
                words = words_of(text)
                hit, found = windows.find(words)
                n_words.append(len(words))
                n_hit.append(0 if hit is None else int(hit.sum()))
                names.append(sorted(x for x in found if x is not None))
                spans.append([] if hit is None else _spans(text, hit))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array(names, pa.list_(pa.string())), pa.array(spans, _SPANS)],
                [*carried, "n_words", "n_hit", "items", "spans"],
            )

    return run


def _merge(carried: list[str]):
    """Count the words inside the spans that several scans have found."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_hit, spans = [], [], []
            for text, found in zip(texts(batch.column("_scanned")), batch.column("spans").to_pylist()):
                covered = np.zeros(len(text) + 1, bool)
                for span in found or []:
                    covered[span["start"] : span["stop"]] = True
                hit = covered[np.array([m.start() for m in _WORD.finditer(text.translate(_KEPT))], np.int64)]
                n_words.append(len(hit))
                n_hit.append(int(hit.sum()))
                spans.append(_spans(text, hit))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()), pa.array([x or [] for x in batch.column("items").to_pylist()], pa.list_(pa.string())), pa.array(spans, _SPANS)],
                [*carried, "n_words", "n_hit", "items", "spans"],
            )

    return run


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, key: str = "doc_id", text: str = "text", carry: Sequence[str] = (), block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Benchmark passages in every text.

    ``benchmark`` has ``item_id`` and ``text``.  A window is ``size`` consecutive
    words of an item, or a shorter item as a whole.  Returns per row ``key``, the
    columns of ``carry``, ``n_words``, ``n_hit`` (words inside an occurrence of
    a window), ``items`` (sorted ids, as strings, of the items found), ``spans``
    (byte ranges of hit words) and ``contaminated`` (a twentieth of the words or
    more are hit).  Null texts and items have no words.  Items that repeat an id
    count once; hits of an item without an id count, but name none.  Columns
    not carried are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").filter("text is not null").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars))
    if blocks > 1:
        items = materialize(items, "benchmark-items")
    carried = [key, *(c for c in carry if c != key)]
    source = docs.select(*carried, F.col(text).alias("_scanned"))
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    schema = f"{types}, n_words long, n_hit long, items array<string>, spans array<struct<start: long, stop: long>>"

    def block(i: int) -> list[tuple[str | None, bytes]]:
        rows = items.filter(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == i).collect()
        return [(r["name"], r["text"].encode()) for r in rows]

    if blocks == 1:
        found = source.mapInArrow(_scan(block(0), size, carried), schema)
    else:
        keyed, parts = source.withColumn("_row", row_key(key, "_scanned")), []
        for i in range(blocks):
            part = keyed.mapInArrow(_scan(block(i), size, ["_row"]), "_row long" + schema[len(types) :])
            parts.append(materialize(part.filter("n_hit > 0").select("_row", "items", "spans").distinct(), "benchmark-hits"))
        hits = reduce(DataFrame.unionAll, parts).groupBy("_row").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"), F.flatten(F.collect_list("spans")).alias("spans")
        )
        found = keyed.join(hits, "_row", "left").mapInArrow(_merge(carried), schema)
    return found.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
