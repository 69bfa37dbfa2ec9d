"""Quality rules from word counts and compression ratios.

Text that repeats itself compresses far better than prose, and encoded or random
text hardly at all.  Ratios of the whole text and of fixed chunks are held
against bands that depend on the length, since a longer text compresses better.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import texts

#: Lowest and highest ratio for texts below a length in bytes.  Prose in a dozen
#: languages lies inside.  From 1 KB up base64, at most 1.35, lies below.
BANDS = [
    (256, 0.0, 3.0), (512, 1.1, 3.0), (1024, 1.2, 3.0), (2048, 1.4, 3.1), (4096, 1.5, 3.4), (16384, 1.6, 3.7), (65536, 2.1, 4.2), (float("inf"), 2.1, 5.0),
]
CHUNK = 4096
SYMBOLS = b"#*$%&|<>"
LEVEL = 3


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text has twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    twice = np.fromiter((often[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(3):
        covered[i : i + len(twice)] |= twice
    return int(covered.sum())


def _repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.split(None, 1)]
    return len(lines) - len(set(lines))


def _banded(size: int, ratio: float) -> bool:
    low, high = next((lo, hi) for below, lo, hi in BANDS if size < below)
    return low <= ratio <= high


def compression_rules(docs: DataFrame, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """Counts, ratios and verdicts of every row.

    Returns ``key``, the columns of ``carry``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``ratio`` (of the whole
    text), ``odd_chunks`` (share of chunks outside their band), ``base_failed``
    (fewer than 50 words, or over half of them repeated) and ``kept``: the base
    rules hold, the whole text lies in its band, and so do three quarters of its
    chunks or more.  Null texts have no words, ratio 0 and are not kept.
    Columns not carried are ignored.
    """
    carried = [key, *(c for c in carry if c != key)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            rows = []
            for text in texts(batch.column("_judged")):
                words = text.split()
                ratio = len(text) / len(pack(text)) if text else 0.0
                chunks = [text[i : i + CHUNK] for i in range(0, len(text), CHUNK)] if len(text) > CHUNK else [text] * bool(text)
                odd = sum(not _banded(len(c), len(c) / len(pack(c))) for c in chunks) / len(chunks) if len(chunks) > 1 else float(not _banded(len(text), ratio))
                rows.append((
                    len(words), len(b"".join(words).decode()), len(text) - len(text.translate(None, SYMBOLS)), _repeated_lines(text), _repeated_words(words),
                    ratio, odd, bool(text) and _banded(len(text), ratio) and odd <= 0.25,
                ))
            kinds = [pa.int64()] * 5 + [pa.float64()] * 2 + [pa.bool_()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)] if rows else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), *columns], [*carried, *names])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio", "odd_chunks", "banded"]
    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    counted = docs.select(*carried, F.col(text).alias("_judged")).mapInArrow(
        run, f"{types}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double, odd_chunks double, banded boolean"
    )
    failed = F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    return counted.withColumn("base_failed", failed).withColumn("kept", F.expr("not base_failed and banded")).drop("banded")
