"""The stages of the corpus pipeline in a row, on documents invented here."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


_LETTERS = random.Random(10)
WORDS = ["".join(_LETTERS.choices("abcdefghijklmnoprstuvw", k=_LETTERS.randint(2, 9))) for _ in range(300)]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


def rows_with_repeats() -> list[tuple]:
    """Made-up texts: single ones, rows that occur twice or thrice, ids used twice, and rows without an id."""
    rng = random.Random(11)
    text = [prose(rng, 90) for _ in range(9)]
    ids = [(1, 0), (2, 1), (2, 1), (3, 2), (4, 2), (5, 3), (5, 4), (None, 5), (None, 6), (None, 6), (None, 7), (6, 7), (None, 8), (None, 8), (None, 8)]
    return [(i, text[t], "en", "s", len(text[t])) for i, t in ids]


def test_one_row_of_each_near_duplicate_group_stays(spark, tmp_path):
    rows = rows_with_repeats()
    rows.append((5, rows[5][1], "de", None, 7))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert Counter(r[1] for r in got) == Counter({r[1] for r in rows}) and set(got) <= set(rows)
    assert Counter(r[0] for r in got) == {1: 1, 2: 1, 3: 1, 5: 2, 6: 1, None: 3}


def test_repeated_rows_and_null_ids_reach_the_end(spark, tmp_path):
    rows, rng = rows_with_repeats(), random.Random(12)
    learnt = [(i, prose(rng, 40) + (" zyxqyz yzzyx" if i % 2 else ""), "en", "s", 0) for i in range(100, 400)]
    spark.createDataFrame(rows + learnt, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], r[0] % 2) for r in learnt], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(rng, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    clean = {r.text for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()} & {r[1] for r in rows}
    packed = corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0 and (doc_id is null or doc_id < 100)").collect()
    assert len(packed) == len(clean) > 5 and all(r.doc_tokens > 90 for r in packed)
    assert sum(r.doc_id is None for r in packed) > 0
