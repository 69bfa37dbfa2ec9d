"""Recognise licences by digests of their normalised texts.

Texts are brought to one canonical form: lower case, one spelling, no
punctuation, no copyright lines.  A digest of the whole document, of each of its
paragraphs and of each line is looked up in a table of known licence digests.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licences use for the same word.
SAME_WORDS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense", "favour": "favor", "organisation": "organization",
    "fulfil": "fulfill", "judgement": "judgment", "merchantibility": "merchantability", "non infringement": "noninfringement", "acknowledgement": "acknowledgment", "v": "version",
    "https": "http",
}

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
_MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
_MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"""
_BSD_SOURCE = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
_BSD_BINARY = """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = "Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY {} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL {} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_HOLDERS = [("the copyright holders", "the copyright holder"), ("the copyright holders", "the copyright owner"), ("the regents", "the regents"), ("the author", "the author")]
_BSD_NAMED = ["the copyright holder", "copyright holder", "the copyright owner", "the University", "the author"]

#: Full texts, and the parts by which they are recognised inside a document.
TEXTS = [
    ("MIT", f"MIT License\n\n{_MIT_GRANT}\n\n{_MIT_NOTICE}\n\n{_MIT_WARRANTY}"),
    ("MIT", f"{_MIT_GRANT}\n\n{_MIT_NOTICE}\n\n{_MIT_WARRANTY}"),
    ("MIT", _MIT_GRANT),
    ("ISC", f"ISC License\n\n{_ISC}\n\n{_ISC_WARRANTY}"),
    ("ISC", f"{_ISC}\n\n{_ISC_WARRANTY}"),
    ("ISC", _ISC),
]

#: Licence names as notices write them.
NAMES = {
    "MIT": ["MIT License", "MIT"], "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"], "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "LGPL version 2.1", "LGPLv2.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    **{
        f"{short}-{n}.0": [f"GNU {name}General Public License, version {n}", f"GNU {name}General Public License v{n}", f"{short} version {n}", f"{short}v{n}"]
        for short, name in (("GPL", ""), ("LGPL", "Lesser "), ("AGPL", "Affero ")) for n in (2, 3)
    },
    **{
        f"CC-{kind}-{n}.0": [
            f"CC {kind} {n}.0", *(f"Creative Commons {k} {n}.0{end}" for k in (kind, long) for end in ("", " License", f" {reach}", f" {reach} License", f" {reach} Public License"))
        ]
        for kind, long in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
        for n, reach in ((2, "Generic"), (3, "Unported"), (4, "International"))
    },
}
NOTICES = ["{}", "Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}", "This work is licensed under the {}", "This work is licensed under a {}", "This work is licensed under {}", "License: {}", "SPDX-License-Identifier: {}"]

_APACHE = [
    'Licensed under the Apache License, Version 2.0 (the "License");', "you may not use this file except in compliance with the License.",
    "You may obtain a copy of the License at", "http://www.apache.org/licenses/LICENSE-2.0",
]
_ASF = """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"""
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
_GNU = [
    ("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"), ("LGPL-2.0", "Library General", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007"), ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
]


def _headers() -> list[tuple[str, str]]:
    """Standard notices at the head of source files, and titles of full texts."""
    found = [("Apache-2.0", " ".join(_APACHE[:n])) for n in range(1, 5)]
    found += [("Apache-2.0", _ASF), ("Apache-2.0", f"{_ASF} {_APACHE[3]}"), ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/")]
    found += [("MPL-2.0", _MPL), ("MPL-2.0", _MPL.replace("http://", "http://www."))]
    for name, kind, n, date in _GNU:
        found.append((name, f"GNU {kind} Public License Version {n}, {date}"))
        for what in ("This program", "This library", "This software", "This file"):
            terms = f"{what} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
            by = "as published by the Free Software Foundation"
            found += [(name, f"{terms} {end}") for end in (f"{by}; either version {n} of the License, or (at your option) any later version.", f"{by}; version {n} of the License.", f"{by}; version {n}.", f"version {n} {by}.")]
    return found


def _bsd_texts() -> list[tuple[str, str]]:
    """The BSD licences with the usual holders, numbered and not, and the clause that only one has."""
    found = []
    for marks, (by, liable) in product((("1.", "2.", "3."), ("", "", "")), _BSD_HOLDERS):
        for named in (None, *_BSD_NAMED):
            name = "BSD-3-Clause" if named else "BSD-2-Clause"
            clauses = [_BSD_SOURCE, _BSD_BINARY, *([_BSD_NAMES.format(named)] if named else [])]
            text = "\n\n".join([_BSD_GRANT, *(f"{m} {c}" for m, c in zip(marks, clauses)), _BSD_WARRANTY.format(by, liable)])
            found += [(name, text), *((name, f"{title}\n\n{text}") for title in NAMES[name])]
            if named:
                found.append((name, f"{marks[2]} {clauses[2]}"))
    return found


def _long_texts() -> list[tuple[str, str]]:
    """Full texts kept as files, with and without the advice that follows the terms."""
    found, end = [], "END OF TERMS AND CONDITIONS"
    for file in files("panelcast.llm").joinpath("license_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        terms = text.split(end)[0]
        found += [(file.name.removesuffix(".txt"), t) for t in {text, terms, terms + end}]
    return found


def normalised(text: Column) -> Column:
    """The canonical form of a licence text; line breaks stay, all else is one space."""
    text = F.regexp_replace(F.lower(text), r"\r\n?", "\n")
    # Terms also speak of "copyright" and number clauses "(c)"; a notice goes on with a sign, a year or a place for one.
    year = r"[^\p{L}\p{N}\n]*([0-9]{4}|yyyy|year)"
    text = F.regexp_replace(text, rf"(?m)^[^\p{{L}}\n]*(copyright( *(\(c\)|©)|{year}|[^\n]*[0-9]{{4}})|(\(c\)|©){year})[^\n]*$|^[^\p{{L}}\n]*all rights reserved[^\p{{L}}\n]*$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    return F.regexp_replace(text, r" ?\n ?", "\n")


def _one_spelling(text: Column) -> Column:
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"\s+", " ")), F.lit(" "))
    text = F.regexp_replace(text, r" v(?=[0-9])", " version ")
    for word, same in SAME_WORDS.items():
        text = F.replace(text, F.lit(f" {word} "), F.lit(f" {same} "))
    return F.trim(text)


def _digest(text: Column) -> Column:
    return F.md5(_one_spelling(text))


def _head(text: Column) -> Column:
    """The first three characters, which no other spelling changes but that of "v"."""
    return F.rtrim(F.translate(F.substring(F.ltrim(text, F.lit(" \n")), 1, 3), "\n", " "))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``text`` of the built-in licence texts and notices."""
    notices = [(name, n.format(written)) for name, forms in NAMES.items() for written in (name, *forms) for n in NOTICES]
    return spark.createDataFrame(sorted({*TEXTS, *notices, *_headers(), *_bsd_texts(), *_long_texts()}), "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licences stated by each text.

    Returns ``key``, ``digest`` of the whole canonical text, ``text_license`` (the
    licence that the whole text is, or null) and ``licenses`` (sorted names found
    as the whole text, a paragraph or a line).  ``known`` has ``license`` and
    ``text`` and defaults to the built-in table; with equal texts the first name
    in order counts.  Null and empty texts match nothing.  Rows that repeat a key
    and text give equal rows.  Other columns are ignored.
    """
    table = known if known is not None else known_licenses(docs.sparkSession)
    table = table.select("license", normalised(F.col("text")).alias("t")).select("license", _digest(F.col("t")).alias("digest"), F.length(_one_spelling(F.col("t"))).alias("n"), _head(_one_spelling(F.col("t"))).alias("head"))
    table = table.filter("n > 0 and license is not null").groupBy("digest").agg(F.min("license").alias("license"), F.max("n").alias("n"), F.min("head").alias("head"))
    longest, heads = table.agg(F.max("n"), F.collect_set("head")).first()
    longest = longest or 0
    form = docs.select(F.col(key).alias("_key"), normalised(F.coalesce(F.col(text), F.lit(""))).alias("t")).withColumn("digest", _digest(F.col("t")))
    form = form.withColumn("row", F.xxhash64("_key", "digest"))
    # Parts longer than any known text, spaces included, cannot be one, nor can those that begin otherwise.
    parts = F.filter(F.concat(F.split("t", "\n"), F.split("t", "\n{2,}")), lambda p: (F.length(p) > 0) & (F.length(p) <= 2 * longest) & (_head(p).isin(heads) | _head(p).startswith("v")))
    parts = form.select("row", F.explode(F.array_distinct(parts)).alias("part")).select("row", _digest(F.col("part")).alias("digest"))
    found = parts.join(table.select("digest", "license"), "digest").groupBy("row").agg(F.collect_set("license").alias("found"))
    whole = form.drop("t").join(table.select("digest", F.col("license").alias("text_license")), "digest", "left").join(found, "row", "left")
    names = F.array_union(F.coalesce("found", F.array().cast("array<string>")), F.array_compact(F.array("text_license")))
    return whole.select(F.col("_key").alias(key), "digest", "text_license", F.array_sort(names).alias("licenses"))
