"""Find periodic runs of words: stretches that repeat themselves after a fixed lag.

A run of period ``q`` is a stretch whose words equal those ``q`` places before,
as far as that holds.  In the alignment of a text with itself shifted by ``q``
(a *diagonal*) it shows as a stretch of equal words.  A run of at least twice its
period, and of ``length`` words or more, guarantees an overlap on its diagonal,
and so a seed:

1. index the k-grams of every text, ``k`` being short enough for every overlap
   of the lags searched to hold a whole one at an anchor, one place in ``step``;
2. list the places where an anchor's k-gram occurs again at one of those lags;
3. per lag, an anchor next to one already covered belongs to the same stretch,
   so each stretch is extended once, at its two ends.

Longer lags guarantee longer overlaps, so ``k`` and ``step`` double with the lag.
Anchors thin out as lags grow denser, which keeps the pairs of a text of ``n``
words below ``5 n`` for each length of k-gram, however repetitive it is.
K-grams are compared by exact names, built by pairing those of half the length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.llm.batches import bytes_of, texts

SHORTEST = 12  # words in the shortest run
SEED = 4  # words in the shortest k-gram; shorter runs than ``SHORTEST`` could lack a seed
BYTES_AT_ONCE = 2 << 20
PAIRS_AT_ONCE = 1 << 21


def _names(code: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Name equal codes alike, from 1 up, at their places; a code met once gets 0."""
    order = np.argsort(code, kind="stable")
    ordered = code[order]
    new = np.ones(len(code), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    repeated = ~new
    repeated[:-1] |= ~new[1:]
    names = np.zeros(n, np.int32)
    names[at[order[repeated]]] = np.cumsum(new & repeated)[repeated]
    return names


def _joined(lag: np.ndarray, first: np.ndarray, last: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join stretches of anchors of one lag where the next begins a ``step`` after the last."""
    order = np.lexsort((first, lag))
    lag, first, last = lag[order], first[order], last[order]
    new = np.ones(len(lag), bool)
    new[1:] = (lag[1:] != lag[:-1]) | (first[1:] != last[:-1] + step)
    ends = np.append(new[1:], True)[: len(lag)]
    return lag[new], first[new], last[ends]


def _covered(names: np.ndarray, size: int, step: int, lags: tuple[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lag, first and last anchor of every stretch in which k-grams recur at that lag."""
    places = np.flatnonzero(names)
    width = np.int64(len(names) + lags[1] + 1)
    index = np.sort(names[places] * width + places)
    anchors = places[places % step == 0]
    key = names[anchors] * width + anchors
    begin = np.searchsorted(index, key + lags[0])
    count = np.searchsorted(index, key + lags[1]) - begin
    anchors, begin, count = anchors[count > 0], begin[count > 0], count[count > 0]
    total, parts, lo = np.cumsum(count), [], 0
    while lo < len(anchors):
        before = total[lo - 1] if lo else 0
        hi = max(lo + 1, int(np.searchsorted(total, before + PAIRS_AT_ONCE)))
        n = count[lo:hi]
        anchor = np.repeat(anchors[lo:hi], n)
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        other = index[np.repeat(begin[lo:hi], n) + within] % width
        parts.append(_joined(other - anchor, anchor, anchor, step))
        lo = hi
    if not parts:
        return (np.empty(0, np.int64),) * 3
    return _joined(*map(np.concatenate, zip(*parts)), step)


def word_runs(word: np.ndarray, shortest: int = SHORTEST) -> np.ndarray:
    """All runs in texts laid end to end, as rows of start, end and period.

    ``word`` numbers the words; no number may occur in two texts, so that no
    k-gram does.  Runs have at least ``shortest`` words and twice their period,
    and their smallest period is given.  Rows are sorted by start, end, period.
    """
    if shortest < SHORTEST:
        raise ValueError(f"the shortest run has at least {SHORTEST} words")
    n, size, found = len(word), 1, []
    by_size = {1: _names(word.astype(np.int64), np.arange(n), n)}

    def reach(at: np.ndarray, lag: np.ndarray, most: int, back: bool) -> np.ndarray:
        """Move places on while the words a lag apart stay equal, by less than ``most`` places."""
        length = 1 << max(0, (most - 1).bit_length() - 1)
        while length:
            names, begin = by_size[length], at - length if back else at
            inside = (begin >= 0) & (begin + lag + length <= n)
            begin = np.where(inside, begin, 0)
            left = names[begin]
            same = inside & (left > 0) & (left == names[np.where(inside, begin + lag, 0)])
            at = np.where(same, at - length if back else at + length, at)
            length //= 2
        return at

    while True:
        half, names = size, by_size[size]
        size *= 2
        both = np.flatnonzero((names[: n - half] > 0) & (names[half:] > 0)) if n > half else np.empty(0, np.int64)
        by_size[size] = _names(names[both] * np.int64(n + 1) + names[both + half], both, n)
        if not by_size[size].any():
            break
        if size < SEED:
            continue
        # An overlap of max(12 - q, q) words holds a k-gram at one of every ``step`` places.
        step, lags = (SEED - 1, (1, 4 * SEED)) if size == SEED else (size, (2 * size, 4 * size))
        lag, first, last = _covered(by_size[size], size, step, lags)
        start = reach(first, lag, step, back=True)
        end = reach(last + size, lag, step, back=False) + lag
        enough = end - start >= np.maximum(2 * lag, shortest)
        found.append(np.stack([start, end, lag], 1)[enough])
    runs = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A multiple of a run's period covers exactly the same words.
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def _numbered(split: Sequence[Sequence[bytes]]) -> np.ndarray:
    """Number the words of several texts, those of each text by themselves."""
    numbers, used = [], 0
    for words in split:
        index = {w: i for i, w in enumerate(dict.fromkeys(words), used)}
        numbers.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)))
        used += len(index)
    return np.concatenate(numbers) if numbers else np.empty(0, np.int64)


def _described(batch: Sequence[bytes], shortest: int) -> Iterator[tuple[int, list[dict], bytes]]:
    """Number of words, runs and the text without repetitions, for each text."""
    split = [t.split() for t in batch]
    runs = word_runs(_numbered(split), shortest)
    ends = np.cumsum([len(w) for w in split])
    bounds = np.searchsorted(runs[:, 0], ends)
    before = begin = 0
    for words, end, bound in zip(split, ends.tolist(), bounds.tolist()):
        if bound == before:
            yield len(words), [], b" ".join(words)
        else:
            own = runs[before:bound] - [begin, begin, 0]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 1], -1)
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            rows = sorted(((s, e - s, q) for s, e, q in own.tolist()), key=lambda r: (r[0], r[2]))
            yield len(words), [{"start": s, "length": n, "period": q} for s, n, q in rows], b" ".join([words[i] for i in kept.tolist()])
        before, begin = bound, end


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_words``, ``runs`` and ``collapsed`` of every row.

    ``runs`` lists ``start`` (number of the first word, from 0), ``length`` and
    smallest ``period`` in words, sorted by start and period.  ``collapsed`` is
    the text with one space between words and without those that any run
    contains after its first period.  Words are split at ASCII white space.  A
    null or empty text has no words, no runs and an empty collapsed text.
    Repeated rows are each returned; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in bytes_of(batches, 1, BYTES_AT_ONCE):
            n, runs, left = zip(*_described(list(texts(batch.column(1))), shortest))
            columns = [batch.column(0), pa.array(n, pa.int64()), pa.array(runs, kind), pa.array(left, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [key, "n_words", "runs", "collapsed"])

    types = f"`{key}` {docs.schema[key].dataType.simpleString()}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(key, text).mapInArrow(run, types)
