"""Token ids of whole texts, with a per-worker memory of words already seen.

Tokenizers that split text before a space give the same ids for a word wherever
it stands.  Most words of a corpus repeat, so each worker keeps the ids of the
words it has met and runs the tokenizer on new ones only.  New words of letters
alone go straight to the merge model, which spares the splitting rules.  The
memory is a pair of Arrow arrays, some 30 bytes a word, and a slice of texts is
looked up in it at once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import bytes_of, joined

BYTES_AT_ONCE = 8 << 20  # words that repeat within a slice of texts are looked up once
WORDS_KEPT = 1_000_000  # beyond this many words, the half not met for longest is forgotten
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_MARKED = r"\A\n?[^\PL\x{130}]+[.,]\z"  # a capital I with a dot gains a combining mark in lower case
# White space that opens or closes a text or stands next to other white space.
_UNEVEN = rf"\A{_SPACE}|{_SPACE}{_SPACE}|{_SPACE}\z"


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words of every text; one after a single line break keeps the break as its first character.

    Texts with uneven white space are split only between two words with one space.
    """
    words = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    if not uneven.true_count:
        return words
    odd = pa.array([_BETWEEN_WORDS.split(t) for t in texts.filter(uneven).to_pylist()], words.type)
    number = np.arange(len(texts))
    number[uneven.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(odd))
    return pa.concat_arrays([words, odd]).take(pa.array(number))


class WordTokens:
    """Encode texts with a tokenizer file; ids come as little-endian unsigned 32-bit bytes.

    The tokenizer must split before a space, around a single line break and
    between letters and ``.`` or ``,``, and spell pieces in byte-level characters,
    as byte-level and word-end BPE vocabularies do.  Special tokens are neither
    added nor recognised.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model, self.spell = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self.met, self.slices = np.empty(0, np.int64), 0  # the slice of texts in which each word was last met
        self.marks = pa.array([b"", *self._encode([".", ","])], pa.binary())
        self.line_break = self._encode(["a\na"])[0][len(self._encode(["a"])[0]) : -len(self._encode(["a"])[0])]
        # Some vocabularies keep the space before a word as part of its first piece.
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _letters(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of letters alone."""
        text = "\n".join([w[1:] if w[0] == "\n" else w for w in words])
        if self.tokenizer.normalizer:
            text = "\n".join(self.tokenizer.normalizer.normalize_str(text).split())
        pieces = self.spell(text)[0][0].split(self.spell("\n")[0][0])
        tokenize, space, found, odd = self.model.tokenize, self.space, {}, []
        for word, plain, piece in zip(words, text.split("\n"), pieces, strict=True):
            if not plain.isalpha():  # lower case can add a combining mark
                odd.append(word)
            elif word[0] == "\n":
                found[word] = self.line_break + array("I", [t.id for t in tokenize(piece)]).tobytes()
            else:
                found[word] = array("I", [t.id for t in tokenize(space + piece)]).tobytes()
        return found | self._others(odd)

    def _others(self, words: list[str]) -> dict[str, bytes]:
        return dict(zip(words, self._encode([w if w[:1] == "\n" else f" {w}" for w in words])))

    def _learn(self, words: pa.StringArray) -> None:
        """Add new words to the memory."""
        if len(self.words) > WORDS_KEPT:
            recent = np.sort(np.argpartition(self.met, len(self.met) // 2)[len(self.met) // 2 :])
            self.words, self.ids, self.met = self.words.take(pa.array(recent)), self.ids.take(pa.array(recent)), self.met[recent]
        names = words.to_numpy(zero_copy_only=False).tolist()
        letters = [w for w in names if w.lstrip("\n").isalpha()]
        found = self._letters(letters) if letters else {}
        found |= self._others([w for w in names if w not in found])
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays([self.ids, pa.array([found[w] for w in names], pa.binary())])
        self.met = np.append(self.met, np.full(len(names), self.slices))

    def _ids(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of different words after a space.  A mark after letters is no part of the word remembered."""
        self.slices += 1
        marked = pc.match_substring_regex(words, _MARKED)
        plain = pc.if_else(marked, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        at = pc.index_in(plain.dictionary, self.words)
        new = plain.dictionary.filter(at.is_null())
        self.met[at.drop_null().to_numpy()] = self.slices
        known = self.ids.take(at)
        if len(new):
            self._learn(new)
            known = pc.replace_with_mask(known, at.is_null(), self.ids[-len(new) :])
        mark = pc.if_else(marked, pc.if_else(pc.ends_with(words, "."), 1, 2), 0)
        return pc.binary_join_element_wise(known.take(plain.indices), self.marks.take(mark), b"")

    def __call__(self, texts: pa.Array, end: bytes = b"") -> pa.BinaryArray:
        """The ids of every text, followed by ``end``.  No text may be null."""
        split = split_words(texts)
        starts = split.offsets.to_numpy() - split.offsets[0].as_py()
        words = split.flatten().dictionary_encode()
        first = self._encode(pc.list_element(split, 0).to_pylist()) if len(texts) else []
        known = self._ids(words.dictionary)
        number = words.indices.to_numpy().copy()
        number[starts[:-1]] = len(known) + np.arange(len(first))  # the first word has no space before it
        number = np.insert(number, starts[1:], len(known) + len(first))
        ids = pa.concat_arrays([known, pa.array([*first, end], pa.binary())]).take(pa.array(number))
        _, offsets, data = ids.buffers()
        ends = np.frombuffer(offsets, np.int32, len(ids) + 1)[starts + np.arange(len(starts))]
        return pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.tobytes()), data])


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def tokenize(
    docs: DataFrame, path: str, end_id: int | None, key: str = "doc_id", text: str = "text", then: Callable | None = None, columns: str | None = None
) -> DataFrame:
    """``key`` and ``ids`` (binary) of every row in the order of its partition.

    ``end_id`` closes each text when given.  A null text is empty.  ``then`` takes
    the batches of ``key`` and ``ids`` in the same Python worker and returns
    batches of ``columns`` instead.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokens(path)
        for batch in bytes_of(joined(batches, 1, BYTES_AT_ONCE // 2), 1, BYTES_AT_ONCE):
            yield pa.RecordBatch.from_arrays([batch.column(0), encode(batch.column(1), end)], [key, "ids"])

    docs = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text"))
    if then:
        return docs.mapInArrow(lambda batches: then(run(batches)), columns)
    return docs.mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, ids binary")
