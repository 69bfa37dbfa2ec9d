"""Group near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint holds, for each of 64 bits, whether most word shingles of a text
have that bit set in their hash.  Fingerprints that differ in two bits or fewer
are linked.  To find them, the ball of one flipped bit is enumerated within each
segment of a fingerprint, and every member of it is looked up in a table of
slots: two fingerprints at distance two share the slot half way between them.
A slot lies within one bit of all its fingerprints, so it holds at most 65 and
no slot can become hot.  Complete distances are checked before a link counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import row_key, texts
from panelcast.llm.components import connected_components
from panelcast.session import materialize

SEGMENTS = 4
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text, zero if it has no word.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle is one shingle.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    stops = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *stops][: max(1, len(words) - shingle_words + 1)]
    stops = stops[shingle_words - 1 :] or stops[-1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), _SHINGLES_AT_ONCE):
        hashes = [digest(joined[a : b - 1], 42) for a, b in zip(starts[i : i + _SHINGLES_AT_ONCE], stops[i : i + _SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (a long holding the 64 bits) of every row."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t, shingle_words) for t in texts(batch.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], [key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint long")


def _ball(mark: str) -> F.Column:
    """The fingerprint itself and its one-bit neighbours, segment by segment."""
    width = 64 // SEGMENTS
    flips = [[1 << bit for bit in range(s * width, (s + 1) * width)] for s in range(SEGMENTS)]
    masks = [0, *(f - (1 << 64) if f >> 63 else f for segment in flips for f in segment)]
    return F.transform(F.array(*map(F.lit, masks)).cast("array<bigint>"), lambda m: F.col(mark).bitwiseXOR(m))


def near_fingerprints(marks: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a``, ``b`` that join all ``fingerprint`` values within ``max_distance``.

    Fingerprints linked by these edges are exactly those linked by all pairs
    within that distance, as every member of a slot is tied to its smallest.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance is 0, 1 or 2")
    # The table is small but each row makes 65 probes: spread it over all tasks.
    tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    marks = marks.select("fingerprint").distinct().repartition(tasks)
    probes = marks.select("fingerprint", F.explode(_ball("fingerprint")).alias("slot"))
    if max_distance < 2:
        table = marks.select(F.col("fingerprint").alias("slot"))
        links = probes.join(table, "slot").select(F.col("slot").alias("a"), F.col("fingerprint").alias("b"))
    else:
        slots = materialize(
            probes.groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).filter("n > 1"), "slots"
        )
        more = slots.filter("n > 2").select("a", F.explode(_ball("slot")).alias("fingerprint")).join(marks, "fingerprint")
        links = slots.select("a", "b").unionAll(more.select("a", F.col("fingerprint").alias("b")))
    return links.filter((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)).distinct()


def _roots(marks: DataFrame, max_distance: int) -> DataFrame:
    """``fingerprint`` and ``root``, one fingerprint that stands for all it is linked to.

    ``marks`` has each fingerprint once.
    """
    roots = connected_components(near_fingerprints(marks, max_distance)).withColumnRenamed("node", "fingerprint")
    return marks.select("fingerprint").join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest key that links of ``max_distance`` bits or
    fewer reach, the row's own included.  Null and wordless texts have
    fingerprint zero and are linked like others.  Rows that repeat a key are
    each returned; null keys never name a component.  Other columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle_words, key, text), "fingerprints")
    kinds = marked.groupBy("fingerprint").agg(F.min(key).alias("least"))
    rooted = kinds.join(_roots(kinds, max_distance), "fingerprint")
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def first_of_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Exactly one row of every near-duplicate group, with all its columns.

    The row with the smallest key stays; a null key comes last, and a hash of
    the row decides between equal keys.  Of rows equal in all columns one stays.
    """
    # Hashes skip nulls, so that the places of nulls are hashed as well.
    hashed = docs.withColumn("_row", row_key(*docs.columns, *(F.col(c).isNull() for c in docs.columns)))
    named = hashed.select(F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col("_row").alias("row")).alias("name"), text)
    marked = materialize(fingerprints(named, shingle_words, "name", text), "fingerprints")
    rows = marked.groupBy("fingerprint", "name").agg(F.count(F.lit(1)).alias("n"))
    kinds = materialize(rows.groupBy("fingerprint").agg(F.min(F.struct("name", "n")).alias("least")), "least-rows")
    first = kinds.join(_roots(kinds, max_distance), "fingerprint").groupBy("root").agg(F.min("least").alias("least"))
    first = materialize(first.select(F.col("least.name.key").alias("_key"), F.col("least.name.row").alias("_row"), F.col("least.n").alias("_n")), "first-rows")

    def chosen(among: DataFrame) -> DataFrame:
        return hashed.join(among.withColumnRenamed("_row", "_first"), (F.col("_row") == F.col("_first")) & F.col(key).eqNullSafe(F.col("_key")), "left_semi")

    # Only rows that occur more than once are shuffled with their texts.
    single, repeated = chosen(first.filter("_n = 1")), first.filter("_n > 1")
    if not repeated.isEmpty():
        single = single.unionAll(chosen(repeated).dropDuplicates([key, "_row"]))
    return single.drop("_row")
