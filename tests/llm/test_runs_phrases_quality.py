"""Periodic runs, collocations and passage attention against plain versions of them.

All texts are made up for these tests: nonsense words, nulls, empty and very
long texts, and rows that occur twice.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelcast.llm import attention, phrases
from panelcast.llm.periodic import periodic_runs, word_runs
from panelcast.llm.queries import repetition_digests

SCHEMA = "doc_id long, text string, lang string, n long, a long, runs string, chunk string, quality int"


def documents(spark, rows):
    """Rows of id, text and language, with columns named like those of the results."""
    return spark.createDataFrame([(i, t, lang, 1, 2, "x", "y", 0) for i, t, lang in rows], SCHEMA).repartition(4)


def plain_runs(words: list, shortest: int = 12) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, found by trying every lag."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(shortest, 2 * q) and i > start:
                found.setdefault((start, i + q), q)
            i += 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


@pytest.fixture(scope="module")
def periodic() -> list[tuple[int | None, str | None, str]]:
    rng = random.Random(2)
    rows = []
    for i in range(150):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(0, 90))]
        if words and i % 3:
            at = rng.randrange(len(words))
            p = 1 + rng.randrange(max(1, (len(words) - at) // 2))
            words[at:] = [words[at + k % p] for k in range(len(words) - at)]
        rows.append((i, "  ".join(words) + "\n", "xx"))
    sequence = " ".join(str(i) for i in range(40))
    odd = [None, "", " \n", "a " * 5000, f"{sequence} {sequence}", f"{sequence} {sequence} 0 x", "é ß é ß é ß é ß é ß é ß é"]
    return [*rows, *((200 + i, t, "xx") for i, t in enumerate(odd)), (0, rows[0][1], "xx"), (None, "b " * 12, "xx")]


def test_runs_and_collapsed_texts_match_trying_every_lag(spark, periodic):
    got = Counter((r["doc_id"], r["n_words"], tuple(map(tuple, r["runs"])), r["collapsed"]) for r in periodic_runs(documents(spark, periodic)).collect())
    expected = Counter()
    for i, text, _ in periodic:
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected[i, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert got == expected


def test_run_digests(spark, periodic):
    row = repetition_digests(documents(spark, [(1, "x " + "a b c " * 5 + "a d " + "e f " * 6, None)])).first()
    lines = b"1,16,3\n18,12,2\n"
    assert row[:6] == (1, 2, 1, 16, 3, 5333)
    assert row["runs_sha256"] == hashlib.sha256(lines).hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"x a b c d e f").hexdigest()
    none = repetition_digests(documents(spark, [(1, None, None)])).first()
    assert none[:6] == (1, 0, None, None, None, None)
    assert none["runs_sha256"] == none["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()


def test_one_word_repeated_very_often_is_one_run():
    assert word_runs(np.zeros(300_000, np.int64)).tolist() == [[0, 300_000, 1]]


def test_no_documents_give_no_runs(spark, periodic):
    assert periodic_runs(documents(spark, periodic).filter("false")).count() == 0


def plain_collocations(rows, least: int, top: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in candidates.items():
            around = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in around):
                continue
            score, cut = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_collocations_match_counting_everything(spark):
    rng = random.Random(7)
    vocabulary = ["Alpha", "beta", "ÉTÉ", "été", "x y", "of", "the", "#1"]

    def text() -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\t ", ". ", ",", "\r\n"]) for _ in range(rng.randint(0, 60)))

    rows = [(i, text(), rng.choice(["en", "fr", None])) for i in range(120)]
    rows += [rows[0], rows[0], (500, None, "en"), (501, "", "de"), (None, "of the " * 400, "en"), (502, "...,,\n", None)]
    expected = plain_collocations(rows, least=5, top=40)
    assert len(expected) == 120
    got = phrases.collocations(documents(spark, rows), least=5, top=40)
    assert sorted(map(tuple, got.collect())) == expected
    empty = phrases.collocations(documents(spark, rows).filter("false"))
    assert empty.columns == got.columns and empty.count() == 0


def test_attention_gradient_matches_differences():
    rng = np.random.default_rng(0)
    count, error = np.array([1, 3, 2]), np.array([1.0, 0.0, 1.0])
    x = rng.random((6, attention.N_FEATURES))
    shapes = {"encoder": (attention.N_FEATURES, 4), "shift": (4,), "v": (4, 3), "u": (4, 3), "w": (3,), "top": (4,), "bias": (1,)}
    model = attention.AttentionModel({k: rng.normal(0, 0.3, s) for k, s in shapes.items()})

    def loss() -> float:
        score = model.forward(x, count)["score"]
        return -np.sum(error * np.log(score) + (1 - error) * np.log(1 - score))

    steps = model.forward(x, count)
    slopes = model.backward(x, count, steps["score"] - error, steps)
    for name, part in model.parts.items():
        at = tuple(n // 2 for n in part.shape)
        part[at] += 1e-5
        above = loss()
        part[at] -= 2e-5
        below = loss()
        part[at] += 1e-5
        assert slopes[name][at] == pytest.approx((above - below) / 2e-5, rel=1e-4, abs=1e-8)


def test_quality_is_learnt_from_labels_of_whole_texts(spark):
    """Bad texts hold one stretch of symbols or repeated words among good ones."""
    rng = random.Random(11)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choice(["ta", "ri", "mo", "en", "ul"]) for _ in range(rng.randint(1, 4))) for _ in range(n)) + "."

    rows, labels = [], []
    for i in range(400):
        good = i % 3 > 0
        junk = rng.choice([f"{prose(1)} " * 60, prose(60).replace(" ", " ## "), prose(60).upper().replace(" ", "!! ")])
        rows.append((i, f"{prose(100)} {'' if good else junk} {prose(rng.randint(1, 300))}", None))
        labels.append((i, int(good)))
    rows += [(900, None, None), (901, "", None), (902, prose(30_000), None), rows[0]]
    labels += [(None, 1), (3, None), (950, 0)]
    docs, marks = documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int")
    model = attention.fit_quality(docs.filter("doc_id % 4 != 0"), marks, most=200, most_passages=8)
    scored = attention.quality_scores(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    held_out = [(r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored if r["doc_id"] % 4 == 0 and r["doc_id"] < 400]
    assert np.mean(held_out) > 0.95
    assert attention.fit_quality(docs, marks.filter("false")).parts["bias"] == 0
    assert attention.quality_scores(docs.filter("false"), model).count() == 0
