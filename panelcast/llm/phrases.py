"""Mine collocations: word sequences that occur far more often than their parts suggest.

Mining is relational.  An occurrence relation says which frequent phrase begins
at which place of which piece.  It is written in order of place, one row for a
stretch of the corpus (a *chunk*), and each longer length comes from the one
before in three steps:

1. merge-join the relation with itself on piece and adjacent place: frequent
   phrases of ``k`` words at two neighbouring places make one of ``k + 1``;
2. group and count, first within chunks and then across them;
3. semi-join the frequent groups back, chunk by chunk, before extending further.

Only counts per chunk are shuffled by phrase, never single occurrences, so a
very common word or phrase adds one entry for each chunk.  Counts travel in
compressed *shelves*: all phrases of a chunk whose hash falls in one range.  The
number of ranges grows with the corpus, so that each fits in a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.batches import texts
from panelcast.session import materialize

CHUNK_WORDS = 2_000_000  # words a chunk holds before it is closed
SHELF_PAIRS = 1_000_000  # counts that come together in a task
ROWS_AT_ONCE = 1 << 16
# A word's id is where it was first listed: task, chunk of the task, number in the chunk.
CHUNK_BITS, LOCAL_BITS = 14, 27
_ONE_MARK = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b".........")
_RELATION = "chunk long, n_places long, ids binary, places binary"


def _packed(*columns: np.ndarray) -> bytes:
    """Whole numbers in few bytes: those of equal weight lie together and compress well."""
    import zstandard

    planes = [np.ascontiguousarray(c.view(np.uint8).reshape(len(c), c.itemsize).T).tobytes() for c in columns]
    return zstandard.compress(b"".join(planes), 1)


def _unpacked(data: bytes, *kinds: type) -> list[np.ndarray]:
    """The columns of ``_packed``, given their types."""
    import zstandard

    raw, out, at = np.frombuffer(zstandard.decompress(data), np.uint8), [], 0
    sizes = [np.dtype(k).itemsize for k in kinds]
    n = len(raw) // sum(sizes)
    for kind, size in zip(kinds, sizes):
        out.append(np.ascontiguousarray(raw[at : at + n * size].reshape(size, n).T).view(kind).ravel())
        at += n * size
    return out


class _Numbers(dict):
    """Number words in order of their first use."""

    def __init__(self, count: Callable[[], int]):
        self.count = count

    def __missing__(self, word: bytes) -> int:
        self[word] = number = self.count()
        return number


def _words(docs: DataFrame, lang: str, text: str) -> DataFrame:
    """The relation of single words and the count of every word in each chunk."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["chunk", "local", "n", "lang", "word", "places"]
        task, closed, held, parts, index = TaskContext.get().partitionId(), 0, 0, [], {}

        def close() -> Iterator[pa.RecordBatch]:
            places = np.concatenate(parts)
            n = np.bincount(places[places >= 0], minlength=sum(map(len, index.values())))
            spoken = sorted((number, name, word) for name, words in index.items() for word, number in words.items() if number >= 0)
            chunk, empty = (task << CHUNK_BITS) + closed, pa.nulls(1, pa.string())
            yield pa.RecordBatch.from_arrays([pa.array([chunk]), pa.nulls(1, pa.int32()), pa.nulls(1, pa.int64()), empty, empty, pa.array([_packed(places)], pa.binary())], names)
            for lo in range(0, len(spoken), ROWS_AT_ONCE):
                part = spoken[lo : lo + ROWS_AT_ONCE]
                counted = [pa.array(np.full(len(part), chunk)), pa.array([s[0] for s in part], pa.int32()), pa.array(n[lo : lo + len(part)])]
                yield pa.RecordBatch.from_arrays([*counted, pa.array([s[1] for s in part]), pa.array([s[2] for s in part], pa.binary()).cast(pa.string()), pa.nulls(len(part), pa.binary())], names)

        used = 0

        def count() -> int:
            nonlocal used
            used += 1
            return used - 1

        for batch in batches:
            by_lang: dict[str, list[bytes]] = {}
            for name, body in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
                by_lang.setdefault(name, []).append(body)
            for name, bodies in by_lang.items():
                if name not in index:
                    index[name] = _Numbers(count)
                    index[name][b"."] = -1
                words = b".".join([*bodies, b""]).lower().translate(_ONE_MARK).replace(b".", b" . ").split()
                parts.append(np.fromiter(map(index[name].__getitem__, words), np.int32, len(words)))
                held += len(words)
            if held >= CHUNK_WORDS:
                yield from close()
                closed, held, used, parts, index = closed + 1, 0, 0, [], {}
        if held:
            yield from close()

    return docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")), text).mapInArrow(run, "chunk long, local int, n long, lang string, word string, places binary")


def _frequent_words(counted: DataFrame, least: int) -> DataFrame:
    """Where chunks list words that occur ``least`` times or more, with their ``id``.

    One row of each word has its count ``a``, ``lang`` and ``word``, which are null in the others.
    """
    everywhere, place = Window.partitionBy("lang", "word"), F.expr(f"shiftleft(chunk, {LOCAL_BITS}) + local")
    found = counted.filter("places is null").withColumns({"a": F.sum("n").over(everywhere), "id": F.min(place).over(everywhere)})
    named = [F.when(F.col("id") == place, F.col(c)).alias(c) for c in ("a", "lang", "word")]
    return materialize(found.filter(F.col("a") >= least).select("chunk", "local", "id", *named), "frequent-words")


def _neighbours(places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join a relation with itself on adjacent places.

    Returns the pairs found, as ``left * width + right`` in order, the relation of
    their numbers, with -1 wherever one does not go on, and their counts.
    """
    both = np.flatnonzero((places[:-1] >= 0) & (places[1:] >= 0))
    pairs, found, n = np.unique(places[both] * np.int64(width) + places[both + 1], return_inverse=True, return_counts=True)
    gap = np.diff(both, prepend=both[:1]) > 1
    joined = np.full(len(both) + int(gap.sum()), -1, np.int32)
    joined[np.arange(len(both)) + np.cumsum(gap)] = found
    return pairs, joined, n


def _kept(relation: DataFrame, listed: DataFrame) -> DataFrame:
    """Semi-join a relation with the frequent phrases that its chunks list.

    A relation of words is numbered by words; one with ``ids`` is first joined with
    itself, as the phrases listed are one word longer.
    """

    def run(relation: pa.Table, listed: pa.Table) -> pa.Table:
        names = ["chunk", "n_places", "ids", "places"]
        if not relation.num_rows or not listed.num_rows:
            return pa.schema([(names[0], pa.int64()), (names[1], pa.int64()), (names[2], pa.binary()), (names[3], pa.binary())]).empty_table()
        (places,) = _unpacked(relation.column("places")[0].as_py(), np.int32)
        ids = relation.column("ids")[0].as_py()
        if ids is not None:
            places = _neighbours(places, len(_unpacked(ids, np.int64)[0]))[1]
        if "listed" in listed.column_names:
            parts = [_unpacked(c, np.int32, np.int32) for c in listed.column("listed").to_pylist()]
            local = np.concatenate([p[0] for p in parts])
            listed_ids = np.concatenate([p[1].astype(np.int64) + (shelf << 32) for shelf, p in zip(listed.column("shelf").to_pylist(), parts)])
        else:
            local, listed_ids = listed.column("local").to_numpy(), listed.column("id").to_numpy()
        number = np.full(max(int(places.max(initial=0)), int(local.max())) + 2, -1, np.int32)  # the last one serves -1
        number[local] = np.arange(len(local))
        places = number[places]
        alone = places < 0
        places = places[~(alone & np.append(True, alone[:-1]))]  # one -1 is enough between stretches
        row = [relation.column("chunk")[0].as_py(), len(places), _packed(listed_ids), _packed(places)]
        return pa.Table.from_pylist([dict(zip(names, row))], pa.schema([(names[0], pa.int64()), (names[1], pa.int64()), (names[2], pa.binary()), (names[3], pa.binary())]))

    return relation.groupBy("chunk").cogroup(listed.groupBy("chunk")).applyInArrow(run, _RELATION)


def _frequent_pairs(relation: DataFrame, least: int, name: str) -> DataFrame:
    """Phrases one word longer than those of ``relation`` that occur ``least`` times or more.

    Returns one row for each phrase, with ``id``, count ``a`` and its two halves,
    ``left`` and ``right``, and one for each chunk and shelf, with ``listed``: which
    of the chunk's phrases are frequent, and the lower half of their ids.
    """
    shelves = int(relation.agg(F.sum("n_places")).first()[0] or 0) // SHELF_PAIRS + 1

    def shelve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, ids, places in zip(*(batch.column(c).to_pylist() for c in range(3))):
                (ids,), (places,) = _unpacked(ids, np.int64), _unpacked(places, np.int32)
                pairs, _, n = _neighbours(places, len(ids))
                left, right = (ids[side] for side in np.divmod(pairs, len(ids)))
                mixed = (left.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ right.view(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
                shelf = ((mixed >> np.uint64(33)) % np.uint64(shelves)).astype(np.int64)
                order = np.argsort(shelf, kind="stable")
                used, begin = np.unique(shelf[order], return_index=True)
                contents = []
                for part in np.split(order, begin[1:]) if len(used) else []:
                    contents.append(_packed(left[part], right[part], n[part].astype(np.int32), np.diff(part, prepend=0).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(np.full(len(used), chunk)), pa.array(contents, pa.binary())], ["shelf", "chunk", "contents"])

    columns = ["shelf", "chunk", "listed", "id", "a", "left", "right"]

    def count(table: pa.Table) -> pa.Table:
        parts = [_unpacked(c, np.int64, np.int64, np.int32, np.int32) for c in table.column("contents").to_pylist()]
        chunk = np.repeat(table.column("chunk").to_numpy(), [len(p[0]) for p in parts])
        local = np.concatenate([np.cumsum(p[3]) for p in parts])
        left, right, n = (np.concatenate([p[i] for p in parts]) for i in range(3))
        order = np.lexsort((right, left))
        left, right = left[order], right[order]
        new = np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1]))
        total, group = np.add.reduceat(n[order].astype(np.int64), np.flatnonzero(new)), np.cumsum(new) - 1
        kept = np.flatnonzero(total[group] >= least)
        order, group, first = order[kept], group[kept], new[kept]
        shelf, schema = table.column("shelf")[0].as_py(), pa.schema([(c, pa.binary() if c == "listed" else pa.int64()) for c in columns])
        phrases = {"id": (shelf << 32) + group[first], "a": total[group[first]], "left": left[kept][first], "right": right[kept][first]}
        by_chunk = np.argsort(chunk[order], kind="stable")
        used, begin = np.unique(chunk[order][by_chunk], return_index=True)
        rows = [by_chunk[lo:hi] for lo, hi in zip(begin, [*begin[1:], len(by_chunk)])]
        listed = [_packed(local[order[r]].astype(np.int32), group[r].astype(np.int32)) for r in rows]
        lists = {"shelf": np.full(len(used), shelf), "chunk": used, "listed": pa.array(listed, pa.binary())}
        filled = [pa.table({c: part[c] if c in part else pa.nulls(n, schema.field(c).type) for c in columns}, schema) for part, n in ((phrases, first.sum()), (lists, len(used)))]
        return pa.concat_tables(filled)

    shelved = relation.select("chunk", "ids", "places").mapInArrow(shelve, "shelf long, chunk long, contents binary")
    return materialize(shelved.groupBy("shelf").applyInArrow(count, "shelf long, chunk long, listed binary, id long, a long, left long, right long"), name)


def _joined(groups: DataFrame, phrases: DataFrame) -> DataFrame:
    """Name phrases by their two overlapping halves and gather the counts of all their parts.

    ``heads`` holds the counts of the first 1, 2, ... words, ``tails`` those of
    the last 1, 2, ... words, both up to the whole phrase.
    """
    left = phrases.select(F.col("id").alias("left"), "lang", F.col("phrase").alias("start"), "heads")
    right = phrases.select(F.col("id").alias("right"), "word", "tails")
    whole = F.array("a")
    return groups.join(left, "left").join(right, "right").select(
        "id", "lang", F.concat_ws(" ", "start", "word").alias("phrase"), "word", "a", F.concat("heads", whole).alias("heads"), F.concat("tails", whole).alias("tails")
    )


def _weakest_cut(words: int) -> Column:
    """The cut with the lowest score, the leftmost on a tie, as ``score``, ``cut``, ``l``, ``r``."""
    cuts = []
    for cut in range(1, words):
        l, r = F.col("heads")[cut - 1], F.col("tails")[words - cut - 1]
        # Decimals, as the product may pass 64 bits.
        score = F.expr(f"(2000000 * cast(a as decimal(20, 0))) div (cast(heads[{cut - 1}] as decimal(20, 0)) + tails[{words - cut - 1}])")
        cuts.append(F.struct(score.cast("long").alias("score"), F.lit(cut).alias("cut"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts)) if len(cuts) > 1 else cuts[0]


def collocations(docs: DataFrame, least: int = 30, most_words: int = 4, covered_percent: int = 80, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` collocations of every language, with their counts and scores.

    Letters A-Z count as small ones.  Pieces end at ``. , ; : ! ?`` and line
    breaks, words at spaces and tabs.  A phrase has 2 to ``most_words`` words of one piece and
    occurs ``least`` times or more.  Its score is ``2,000,000 a / (l + r)``,
    rounded down, at the cut where that is lowest: ``a``, ``l`` and ``r`` count the
    phrase, the part before and the part after the cut.  A phrase is left out if a
    longer one around it occurs at least ``covered_percent`` as often.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words in
    the language) and ``score``, ranked by score, count and phrase.  Null texts are
    empty, a null language is ``und``, repeated rows count each time, other
    columns are ignored.
    """
    relation = materialize(_words(docs, lang, text), "word-places")
    totals = relation.filter("places is null").groupBy("lang").agg(F.sum("n").alias("n"))
    listed, found = _frequent_words(relation, least), []
    places = listed.select("chunk", "local", "id")
    relation = relation.filter("places is not null").select("chunk", F.lit(None).cast("binary").alias("ids"), "places")
    phrases = listed.filter("word is not null").select("id", "lang", F.col("word").alias("phrase"), "word", "a", F.array("a").alias("heads"), F.array("a").alias("tails"))
    for words in range(2, most_words + 1):
        relation = materialize(_kept(relation, places), f"places-{words - 1}")
        listed = _frequent_pairs(relation, least, f"frequent-phrases-{words}")
        places = listed.filter("listed is not null").select("chunk", "shelf", "listed")
        groups = listed.filter("left is not null").select("id", "left", "right", "a")
        if words > 2:
            # Any longer phrase around one is at most as frequent as that with one word more.
            around = groups.select(F.explode(F.array("left", "right")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("around"))
            inside = F.coalesce(F.col("around").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * covered_percent, F.lit(False))
            found.append(phrases.join(around, "id", "left").filter(~inside).withColumn("weakest", _weakest_cut(words - 1)))
        phrases = materialize(_joined(groups, phrases), f"named-phrases-{words}")
    found.append(phrases.withColumn("weakest", _weakest_cut(most_words)))
    every = None
    for part in found:
        part = part.select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
        every = part if every is None else every.unionAll(part)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = every.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
