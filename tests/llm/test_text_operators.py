"""Text operators against brute-force versions, on small rows with odd cases.

The texts are made up for these tests: nonsense words, repeated passages, nulls,
empty and very long texts, and rows that occur twice.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import textwrap
import time
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from panelcast.llm import batches, compression, decontaminate, direct_codes, licenses, packing, repeats, simhash, token_counts, tokens, toxicity
from panelcast.llm.queries import tokenizer
from panelcast.llm.suffixes import repeated_starts, suffix_ranks

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, row long, ids string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice(["the", "on", "ér", "nd", "sha", "ti", "Wo", "9"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int, str | None]]:
    rng = random.Random(5)
    shared, plain = words(rng, 80), words(rng, 200)
    texts = [words(rng, rng.randint(1, 300)) for _ in range(25)]
    texts += [f"{words(rng, 60)}\n{shared} {words(rng, 40)}" for _ in range(12)] + [plain] * 4
    texts += [plain.replace("on", "in", i) for i in range(1, 5)]
    texts += [None, "", " \n\t", "a", "x" * 900, "ab " * 400, words(rng, 20_000), "one\n\n two  three   four five", "#$ | <b> %%", "!" * 30, "日本語 " * 90]
    return list(enumerate(texts, 10))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents over several partitions, with extra columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None, "s", 7, 8, "x") for i, t in rows], SCHEMA).repartition(5, "doc_id").cache()


def test_suffix_ranks_match_sorting():
    rng = np.random.default_rng(3)
    for _ in range(150):
        text = rng.integers(1, int(rng.integers(2, 6)), int(rng.integers(1, 60)))
        assert np.argsort(suffix_ranks(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_repeated_starts_match_counting():
    rng = random.Random(4)
    for _ in range(100):
        size = rng.randint(2, 7)
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(size, 20))) for _ in range(rng.randint(1, 5))]
        counts = np.array([rng.randint(1, len(t) - size + 1) for t in texts])
        seen = Counter(t[i : i + size] for t, n in zip(texts, counts) for i in range(n))
        assert [f.tolist() for f in repeated_starts(texts, counts, size)] == [[seen[t[i : i + size]] > 1 for i in range(n)] for t, n in zip(texts, counts)]


@pytest.mark.parametrize("most", [repeats.MOST_STRETCHES, 1])
@pytest.mark.parametrize("whole", [None, "characters"])
def test_repeats_match_brute_force(docs, rows, most, whole):
    length = 200
    raw = {i: (t or "").encode() for i, t in rows}
    seen = Counter(t[i : i + length] for t in raw.values() for i in range(len(t) - length + 1))
    got = {r.doc_id: r for r in repeats.remove_repeats(docs, length=length, most_stretches=most, carry=["n_words"], whole=whole).collect()}
    assert len(got) == len(rows)
    for key, text in raw.items():
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                covered[i : i + length] = True
        want = bytes(b for b, c in zip(text, covered) if not c)
        if whole:
            assert got[key].kept.decode() is not None and len(got[key].kept) - len(want) <= 4 * len(got[key].spans)
        else:
            assert bytes(got[key].kept) == want and got[key].n_removed == covered.sum()


def test_repeats_of_equal_rows_and_empty_tables(spark):
    text = "".join(random.Random(1).choice("abcdef") for _ in range(400))
    twice = spark.createDataFrame([(1, text), (1, text), (None, text[:100])], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(twice).collect()) == [(0, 0), (1, 400), (1, 400)]
    assert repeats.remove_repeats(twice.limit(0)).count() == 0


def brute_fingerprint(text: str, size: int) -> int:
    found = [w.lower() if w.isascii() else "".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
    shingles = [" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_near_duplicates_match_all_pairs(spark, docs, rows, distance):
    want = {i: brute_fingerprint(t or "", 3) for i, t in rows}
    group = {i: i for i in want}
    for _ in want:
        for a in want:
            group[a] = min(group[b] for b in want if (want[a] ^ want[b]).bit_count() <= distance)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicate_groups(docs, 3, distance).collect()}
    assert got == {i: (want[i], group[i]) for i in want}


def test_links_of_clustered_fingerprints_reach_as_far_as_all_pairs(spark):
    rng = random.Random(9)
    marks = {0, -1, 1 << 62}
    while len(marks) < 300:
        base = rng.choice(sorted(marks))
        value = base ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ rng.choice([0, 1 << rng.randrange(63)])
        marks.add(value)
    marks = sorted(marks)

    def reach(edges):
        root = {m: m for m in marks}
        changed = True
        while changed:
            changed = False
            for a, b in edges:
                low = min(root[a], root[b])
                changed |= root[a] != low or root[b] != low
                root[a] = root[b] = low
        return root

    table = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    links = simhash.near_fingerprints(table, 2)
    pairs = [(a, b) for a in marks for b in marks if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2]
    want = reach(pairs)
    assert reach([(r.a, r.b) for r in links.collect()]) == want
    got = {r.node: r.root for r in simhash.connected_components(links).collect()}
    assert {m: got.get(m, m) for m in marks} == want


@pytest.mark.parametrize("block_chars", [decontaminate.BLOCK_CHARS, 300])
def test_contamination_matches_brute_force(spark, docs, rows, block_chars):
    long = next(t for _, t in rows if t and len(t) > 5000)
    items = [("b", " ".join(long.split()[40:70])), ("a", " ".join(long.split()[60:90]).upper()), ("short", "Three, FOUR!"), ("none", "?!"), ("null", None), (None, "ab ab ab"), ("b", " ".join(long.split()[200:220]))]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    split = lambda t: pattern.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
    got = {r.doc_id: r for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id string, text string"), carry=["row"], block_chars=block_chars).collect()}
    for key, text in rows:
        found, hit, names = split(text), set(), set()
        for name, item in items:
            parts = split(item)
            n = min(13, len(parts))
            windows = {tuple(parts[i : i + n]) for i in range(len(parts) - n + 1)} if n else set()
            for i in range(len(found) - n + 1 if n else 0):
                if tuple(found[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    names.add(name)
        row = got[key]
        assert (row.n_words, row.n_hit, row.items, row.row) == (len(found), len(hit), sorted(names - {None}), 8)
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(found))
        assert sum(len(split((text or "").encode()[s.start : s.stop].decode())) for s in row.spans) == len(hit)


def test_repeated_benchmark_items_are_sent_once(spark, docs, monkeypatch):
    sent, scan, rng = [], decontaminate._scan, random.Random(4)
    monkeypatch.setattr(decontaminate, "_scan", lambda items, *rest: sent.append(items) or scan(items, *rest))
    items = [(i, words(rng, 15)) for i in range(12)]
    benchmark = spark.createDataFrame(items + items[:1] * 40, "item_id long, text string")
    assert decontaminate.contamination(docs, benchmark, block_chars=sum(len(t) for _, t in items) // 2).count() == docs.count()
    assert len(sent) in (2, 3) and sorted(int(n) for block in sent for n, _ in block) == list(range(12))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_memory_gives_the_ids_of_whole_texts(rows, name, monkeypatch):
    whole, texts = Tokenizer.from_file(tokenizer(name)), [t or "" for _, t in rows]
    texts += ["one\ntwo.\nThree, \u0130. a\u0130 it's", "a \u0130.\n\u0130,\n\nb", "\nx\u0301y \u03a3\u03c2\u03a3.\nz "]
    monkeypatch.setattr(tokens, "WORDS_KEPT", 50)
    encode = tokens.WordTokens(tokenizer(name))
    for part in (texts[:9], texts[9:], texts, []):
        got = encode(pa.array(part, pa.string()), np.array([7], "<u4").tobytes()).to_pylist()
        assert [np.frombuffer(i, "<u4").tolist() for i in got] == [[*whole.encode(t, add_special_tokens=False).ids, 7] for t in part]
    slices = encode(pa.array(texts).slice(3, 8)).to_pylist()
    assert [np.frombuffer(i, "<u4").tolist() for i in slices] == [whole.encode(t, add_special_tokens=False).ids for t in texts[3:11]]


def test_slices_by_bytes_keep_every_row():
    batch = pa.RecordBatch.from_pydict({"k": range(6), "text": ["ab", None, "x" * 50, "", "éé", "abc"]})
    slices = [s.column(0).to_pylist() for s in batches.bytes_of([batch, batch.slice(0, 0)], 1, 5)]
    assert slices == [[0, 1], [2], [3, 4], [5]]
    assert [j.column(0).to_pylist() for j in batches.joined(iter([batch, batch.slice(1, 1), batch.slice(0, 2)]), 1, 55)] == [[*range(6)], [1, 0, 1]]


def test_uneven_white_space():
    spaces = [chr(c) for c in range(0x3100) if chr(c).isspace()]
    rows = ["a b\nc", " a", "a\n", "a  b", "a \nb", "a\n b", "a\n\nb", "a\tb", "a\t b", "", "a", *spaces, *(f"a {s}b" for s in spaces), "a\u200bb c"]
    for text, words in zip(rows, tokens.split_words(pa.array(rows)).to_pylist(), strict=True):
        uneven = re.search(r"\s\s|^\s|\s$", text)
        assert words == (re.split(r"(?<=\S) (?=\S)", text) if uneven else text.replace("\n", " \n").split(" "))


def test_packing_covers_every_id_once(docs, rows):
    pieces, whole = defaultdict(list), Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = packing.pack_sequences(docs, tokenizer("byte_bpe_50k.json"), end_id=1, length=64).collect()
    for r in got:
        pieces[r.doc_id].append(r)
    for key, text in rows:
        own = sorted(pieces[key], key=lambda r: r.start)
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert [i for r in own for i in np.frombuffer(r.ids, "<u4").tolist()] == ids and own[0].doc_tokens == len(ids)
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in got)
    assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert all(r.offset + r.length <= 64 for r in got)


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path, whole = str(tmp_path / "files"), Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    direct_codes.write_token_files(docs, path, tokenizer("word_bpe_49k.json"), end_id=2, file_ids=500)
    got, place = {r.doc_id: r for r in direct_codes.read_token_files(spark, path).collect()}, 0
    for key, text in sorted(rows):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[key].ids, "<u4").tolist() == ids and got[key].start == place
        place += len(ids)
    contents = [(tmp_path / "files" / f).read_bytes() for f in os.listdir(tmp_path / "files") if f.startswith("part-")]
    files = [direct_codes.TokenFile(c) for c in contents if c]
    assert len(files) > 3 and all([f[i] for i in range(f.n_ids)] == f.ids().tolist() for f in files[:4])


def test_direct_codes_of_wide_ids():
    ids = np.random.default_rng(1).integers(0, 1 << np.random.default_rng(2).integers(0, 32, 3000), dtype=np.uint32)
    content = direct_codes.struct.pack(direct_codes._HEAD, direct_codes.MAGIC, 0, 0, len(ids), 0) + direct_codes.encode_ids(ids) + b"\n"
    file = direct_codes.TokenFile(content)
    assert file.ids().tolist() == ids.tolist() == [file[i] for i in range(len(ids))]


@pytest.mark.parametrize(("block", "width"), [(1 << 20, 4), (7, 4), (7, 2)])
def test_token_counts_of_flat_files(spark, tmp_path, block, width):
    rng, sizes = random.Random(8), [0, 0, 5, 1, 30, 0, 14, 7, 6, 2]
    docs = [[rng.choice([3, 0, 0xFF00, 77, 70000 if width == 4 else 7]) for _ in range(n)] for n in sizes]
    frame = spark.createDataFrame([(np.array(d, "<u4").tobytes(),) for d in docs], "ids binary").coalesce(1)
    contents = frame.mapInArrow(token_counts.flat_contents(255, width, file_bytes=42 * width), "content binary")
    token_counts.write_flat_files(contents, str(tmp_path / "flat"))
    got = token_counts.count_tokens(spark, str(tmp_path / "flat"), 255, width, block).orderBy("file", "document").collect()
    assert Counter(r.n_tokens for r in got) == Counter(sizes) and sorted(r.document for r in got) == [0, 0, 1, 1, 2, 2, 3, 3, 4, 5]
    (tmp_path / "open").mkdir()
    (tmp_path / "open" / "a").write_bytes(np.array([1, 255, 255, 4, 4, 4], f"<u{width}").tobytes())
    (tmp_path / "open" / "empty").write_bytes(b"")
    read = token_counts.count_tokens(spark, str(tmp_path / "open"), 255, width, block).orderBy("start").collect()
    assert [(r.start, r.n_tokens) for r in read] == [(0, 1), (2, 0), (3, 3)]


def test_an_id_too_wide_for_a_flat_file_stops_the_job(spark):
    frame = spark.createDataFrame([(np.array([70000], "<u4").tobytes(),)], "ids binary")
    with pytest.raises(Exception, match="more than 2 bytes"):
        frame.mapInArrow(token_counts.flat_contents(255), "content binary").collect()


def test_quality_counts_match_brute_force(docs, rows):
    got = {r.doc_id: r for r in compression.compression_rules(docs).collect()}
    for key, text in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        often = Counter(windows)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        again = len({j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)})
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again)
        row = got[key]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (len(found) < 50 or 100 * again > 50 * len(found)) and not (row.kept and row.base_failed)


def test_compression_bands_reject_noise_and_repetition(spark):
    rng = random.Random(2)
    noise = "".join(rng.choice("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/ ") for _ in range(9000))
    prose = "\n".join(words(rng, 12) for _ in range(60))
    lines = "\n".join(f"{i} spam spam and more spam of the same kind as ever" for i in range(300))
    got = compression.compression_rules(spark.createDataFrame([(1, noise.encode().hex() * 9), (2, prose), (3, lines)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in got} == {1: False, 2: True, 3: False}


def test_compression_bands_reject_what_the_base_rules_let_through(spark):
    """Random base64 in lines, and a made-up phrase again and again with a new number each time."""
    rng = random.Random(2)
    coded = [base64.encodebytes(rng.randbytes(n)).decode() for n in (3000, 9000, 60_000)]
    phrases = [" ".join(f"order shipped {rng.randrange(10**8)}" for _ in range(n)) for n in (250, 600)]
    got = compression.compression_rules(spark.createDataFrame(list(enumerate(coded + phrases)), "doc_id long, text string")).collect()
    assert len(got) == 5 and not any(r.base_failed or r.kept for r in got)


def test_licenses(spark):
    mit = next(t for n, t in licenses.TEXTS if n == "MIT" and t.startswith("MIT"))
    wrapped = re.sub(r"(.{50}\S*) ", r"\1\n", mit.replace("MIT License\n", "MIT Licence\n\nCopyright (c) 2020 A. Person\n", 1)).upper()
    docs = [(1, mit), (2, wrapped), (3, "ti on nd.\nReleased under the MIT Licence!"), (4, "Licensed under CC BY-NC 4.0."), (5, "the mit of"), (6, None), (7, ""), (7, ""),
            (8, "Licensed under the Apache License, Version 2.0.\nGPLv3")]
    got = {r.doc_id: (r.text_license, r.licenses) for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: ("MIT", ["MIT"]), 2: ("MIT", ["MIT"]), 3: (None, ["MIT"]), 4: ("CC-BY-NC-4.0",) * 1 + (["CC-BY-NC-4.0"],), 5: (None, []), 6: (None, []), 7: (None, []), 8: (None, ["Apache-2.0", "GPL-3.0"])}


def test_licenses_are_known_by_text_and_by_header(spark):
    texts = [(f.stem, f.read_text()) for f in sorted((Path(licenses.__file__).parent / "license_texts").iterdir())]
    bsd = """Copyright (c) 2016, A. Person\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without modification,\nare permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this\nlist of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,\nthis list of conditions and the following disclaimer in the documentation\nand/or other materials provided with the distribution.
%s
""" + licenses._BSD_WARRANTY.format("THE COPYRIGHT HOLDERS", "THE COPYRIGHT HOLDER")
    third = "\n3. Neither the name of the copyright holder nor the names of its contributors\nmay be used to endorse or promote products derived from this software without\nspecific prior written permission.\n"
    texts += [("BSD-3-Clause", bsd % third), ("BSD-2-Clause", bsd % "")]
    headers = [
        ("Apache-2.0", '# Copyright 2020 A. Person\n#\n# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except in compliance with the License.\nimport os'),
        ("AGPL-3.0", "/*\n * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU Affero General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or\n * (at your option) any later version.\n *\n */ int a;"),
        ("MPL-2.0", "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */\n\nint a;"),
        ("CC-BY-SA-4.0", "on nd\nThis work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("BSD-3-Clause", f"on nd\n\n{bsd % third}\n\nti"),
    ]
    docs = [(i, t) for i, (_, t) in enumerate(texts + headers)]
    got = {r.doc_id: (r.text_license, r.licenses) for r in licenses.find_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {i: (name if i < len(texts) else None, [name]) for i, (name, _) in enumerate(texts + headers)}


def test_toxicity_learns_word_parts(spark):
    """The insult is an invented stem with random endings, nearly all of them new in the held-out texts."""
    rng = random.Random(3)
    known = words(rng, 500).split()
    prose = lambda n: " ".join(rng.choices(known, k=n))
    ending = lambda: "".join(rng.choice("bcdfgklmnprstv") + rng.choice("aeiou") for _ in range(2))
    clean = [prose(rng.randint(20, 200)) for _ in range(600)]
    toxic = lambda: [f"{prose(rng.randint(5, 15))} zlorg{ending()} {prose(rng.randint(5, 15))}" for _ in range(150)]
    seen, unseen = toxic(), toxic()
    docs = [(i, t) for i, t in enumerate(clean[:300] + seen + clean[300:] + unseen)] + [(5000, None), (5001, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i >= 300)) for i in range(450)] + [(5000, 1), (1, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(frame, toxicity.fit_toxicity(frame, labels)).collect()}
    assert got[5000] == got[5001] == 0
    assert np.mean([got[i] >= 0.3 for i in range(750, 900)]) > 0.9 and np.mean([got[i] >= 0.3 for i in range(450, 750)]) < 0.05


def test_toxicity_learns_from_every_passage_of_long_texts():
    """Each toxic text has one invented insult of its own among 6,400 plain words."""
    rng = random.Random(4)
    plain = ["".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(2, 9))) for _ in range(400)]
    insults = ["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)) for _ in range(50)]
    labelled = [(" ".join(rng.choices(plain, k=3200)).encode(), 0) for _ in insults]
    for insult in insults:
        text = rng.choices(plain, k=6400)
        text[rng.randrange(6400)] = insult
        labelled.append((" ".join(text).encode(), 1))
    model = toxicity.fit(labelled)
    unseen = model.worst(["".join(rng.choices("bcdfghjklmnpqrstvwxz", k=9)).encode() for _ in range(1000)])
    assert np.mean(model.worst([w.encode() for i, w in enumerate(insults) if i % 5]) > np.percentile(unseen, 90)) > 0.8


def test_checksum_split_uses_the_decimal_id(spark):
    from panelcast.llm.queries import held_out

    got = {r.doc_id: r.h for r in spark.range(40).withColumnRenamed("id", "doc_id").withColumn("h", held_out()).collect()}
    assert got == {i: zlib.crc32(str(i).encode()) % 4 == 2 for i in range(40)} and hashlib


def test_rewrapped_licences_are_recognised(spark):
    """Short licences and notices wrapped at any width are still the whole text."""
    known = [(n, t) for n, t in licenses.TEXTS if len(t) > 300] + [(n, t) for n, t in licenses._bsd_texts() if len(t) > 1000][:4]
    known += [(n, t) for n, t in licenses._long_texts() if n == "Apache-2.0"]
    rows = []
    for name, text in known:
        paragraphs = re.split(r"\n\s*\n", f"Copyright (c) 2020 Some Body\n\n{text}")
        rows += [(len(rows) + i, name, "\n\n".join(textwrap.fill(p, width) for p in paragraphs)) for i, width in enumerate(range(60, 101, 4))]
    docs = spark.createDataFrame(rows, "doc_id long, name string, text string")
    found = licenses.find_licenses(docs).join(docs.select("doc_id", "name"), "doc_id").select("name", "text_license").collect()
    assert len(found) == len(rows) and not [r for r in found if r["name"] != r["text_license"]]
