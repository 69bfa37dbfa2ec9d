"""Score texts for toxicity with averaged subword embeddings and a linear softmax.

A word is the average of the vectors of its character n-grams.  A passage is the
average over its ``PASSAGE_WORDS`` places, where a repeated word fills one place
and the others stay zero, so that a word said thirty times weighs as much as one
said once.  A two-class softmax on top tells toxic passages from others.  Vectors and softmax are trained together.  Misspellings and unseen
forms share most n-grams with known words, so they get similar vectors.  A text
is as toxic as its worst passage, however long the rest of it is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import rows_of, texts
from panelcast.llm.decontaminate import words_of
from panelcast.llm.suffixes import RollingHash
from panelcast.llm.tokens import word_tokens

GRAMS = (3, 4, 5, 6)
BUCKET_BITS = 17
DIMENSIONS = 8
PASSAGE_WORDS = 32
MOST_LABELLED = 2500  # labelled texts of each class the model is fitted on
WORDS_KEPT = 100_000


def subwords(words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Index of the word and hash bucket of every n-gram of ``<word>``."""
    data = np.frombuffer(b"<" + b"><".join(words) + b">", np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    ends, word = np.cumsum(sizes), np.repeat(np.arange(len(words)), sizes)
    rolling, owner, bucket = RollingHash(data), [], []
    for n in GRAMS:
        at = np.flatnonzero(np.arange(len(data)) + n <= ends[word])
        owner.append(word[at])
        bucket.append((rolling(at, at + n) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.concatenate(owner), np.concatenate(bucket)


class ToxicityModel:
    """A fitted model: one weight per n-gram bucket and a bias.

    With two classes, averaging and the softmax are linear, so the product of a
    bucket's vector and the difference of the class weights is all scoring needs.
    """

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias, self.known = weights, bias, {}

    def __getstate__(self) -> tuple:
        return self.weights, self.bias

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def score(self, batch: Sequence[bytes]) -> np.ndarray:
        """Toxicity of each text from 0 to 1; a text without words has none."""
        odds = self.worst(batch)
        return np.where(np.isfinite(odds), 1 / (1 + np.exp(-np.clip(odds, -30, 30))), 0.0)

    def worst(self, batch: Sequence[bytes]) -> np.ndarray:
        """Log odds of each text's most toxic passage."""
        split = [words_of(t) for t in batch]
        new = list(set().union(*split).difference(self.known))
        if new:
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
                new = list(set().union(*split))
            owner, bucket = subwords(new)
            total = np.bincount(owner, self.weights[bucket], len(new)) / np.maximum(np.bincount(owner, minlength=len(new)), 1)
            self.known.update(zip(new, total.tolist()))
        out = []
        for words in split:
            if not words:
                out.append(-np.inf)
                continue
            passages = (set(words[i : i + PASSAGE_WORDS]) for i in range(0, len(words), PASSAGE_WORDS))
            worst = max(sum(map(self.known.__getitem__, p)) for p in passages) / PASSAGE_WORDS
            out.append(worst + self.bias)
        return np.array(out, float)


def _calibrated(model: ToxicityModel, labelled: Sequence[tuple[bytes, int]], steps: int = 50) -> ToxicityModel:
    """Rescale log odds of passages to those of whole texts, by logistic regression.

    The worst of many passages is high by chance alone; texts that the model has
    not seen tell how high.
    """
    odds, toxic = model.worst([t for t, _ in labelled]), np.array([y for _, y in labelled], float)
    toxic, odds = toxic[np.isfinite(odds)], odds[np.isfinite(odds)]
    if not 0 < toxic.sum() < len(toxic):
        return model
    target = np.where(toxic == 1, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / (len(toxic) - toxic.sum() + 2))
    x = np.stack([np.clip(odds, -20, 20), np.ones(len(odds))], 1)
    line = np.array([1.0, 0.0])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (guess * (1 - guess))[:, None]).T @ x + 1e-3 * np.eye(2)
        line -= np.clip(np.linalg.solve(curve, x.T @ (guess - target)), -1, 1)
    if line[0] <= 0:
        return model
    return ToxicityModel((model.weights * line[0]).astype(np.float32), float(model.bias * line[0] + line[1]))


def fit(texts_labelled: Sequence[tuple[bytes, int]], epochs: int = 5, least_steps: int = 600, batch: int = 256, rate: float = 2.0, seed: int = 1) -> ToxicityModel:
    """Train n-gram vectors and softmax weights together on labelled texts.

    All passages of a clean text are clean.  Of a toxic text, every passage is
    taken as toxic in the first pass, and later only those that the model finds
    at least half as toxic as the text's worst one.  Every fifth text is held
    back to calibrate the scores.  Few texts are seen more often, until
    ``least_steps`` updates are made.
    """
    labelled = [x for i, x in enumerate(texts_labelled) if i % 5]
    rng = np.random.default_rng(seed)
    index: dict[bytes, int] = {}
    passages, label, owner = [], [], []
    for i, (text, toxic) in enumerate(labelled):
        words = words_of(text)
        for s in range(0, len(words), PASSAGE_WORDS):
            passages.append(np.fromiter({index.setdefault(w, len(index)) for w in words[s : s + PASSAGE_WORDS]}, np.int32))
            label.append(toxic)
            owner.append(i)
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    top, bias = rng.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)
    if not passages:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -30.0)
    word, bucket = subwords(list(index))
    order = np.argsort(word, kind="stable")
    word, bucket = word[order], bucket[order].astype(np.int32)
    count = np.bincount(word, minlength=len(index))
    offset = np.cumsum(count) - count
    label, owner = np.array(label), np.array(owner)
    seen, seen_top, used = np.full(len(vectors), 1e-5, np.float32), np.full(top.shape, 1e-6), np.ones(len(passages), bool)
    chance = np.zeros(len(passages))
    for _ in range(max(epochs, -(-least_steps * batch // len(passages)))):
        order = rng.permutation(np.flatnonzero(used))
        for lo in range(0, len(order), batch):
            rows = order[lo : lo + batch]
            sizes = np.array([len(passages[r]) for r in rows])
            kinds, place = np.unique(np.concatenate([passages[r] for r in rows]), return_inverse=True)
            n = count[kinds]
            begin = np.cumsum(n) - n
            grams = bucket[np.repeat(offset[kinds] - begin, n) + np.arange(n.sum())]
            words = np.add.reduceat(vectors[grams], begin) / n[:, None]
            mean = np.add.reduceat(words[place], np.cumsum(sizes) - sizes) / PASSAGE_WORDS
            logits = mean @ top + bias
            logits -= logits.max(axis=1, keepdims=True)
            guess = np.exp(logits)
            guess /= guess.sum(axis=1, keepdims=True)
            chance[rows] = guess[:, 1]
            error = guess.copy()
            error[np.arange(len(rows)), label[rows]] -= 1
            back = np.repeat(error @ top.T / PASSAGE_WORDS, sizes, axis=0)
            word_back = np.stack([np.bincount(place, back[:, d], len(kinds)) for d in range(DIMENSIONS)], 1) / n[:, None]
            touched, at = np.unique(grams, return_inverse=True)
            spread = np.repeat(word_back, n, axis=0)
            step = np.stack([np.bincount(at, spread[:, d], len(touched)) for d in range(DIMENSIONS)], 1)
            seen[touched] += (step**2).mean(axis=1)
            vectors[touched] -= rate * step / np.sqrt(seen[touched])[:, None]
            slope = mean.T @ error
            seen_top += slope**2
            top -= rate * slope / np.sqrt(seen_top)
            bias -= rate * error.mean(axis=0)
        worst = np.zeros(len(labelled))
        np.maximum.at(worst, owner, chance)
        used = (label == 0) | (chance >= worst[owner] / 2)
    model = ToxicityModel((vectors @ (top[:, 1] - top[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
    return _calibrated(model, texts_labelled[::5])


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Fit on at most ``most`` labelled texts of each class, chosen by a hash of the key.

    ``labels`` has ``key`` and ``toxic``; rows with a null in either are ignored,
    and so are null texts.
    """
    labels = labels.select(F.col(key), F.col("toxic").cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1) & F.col(key).isNotNull())
    chosen = [labels.filter(F.col("toxic") == c).orderBy(F.xxhash64(key), key).limit(most) for c in (0, 1)]
    # Two ids and labels per class: the bound is ``most``.
    rows = docs.select(key, text).join(F.broadcast(chosen[0].unionAll(chosen[1])), key).filter(F.col(text).isNotNull())
    return fit([(r[text].encode(), r["toxic"]) for r in rows.select(key, text, "toxic").sort(key).toLocalIterator()])


def toxicity_scores(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """``key``, the columns of ``carry`` and ``score`` (0 to 1) of every row.

    Null and wordless texts score 0.  Columns not carried are ignored.
    """
    carried = [key, *(c for c in carry if c != key)]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_tokens.cache_clear()  # a worker that tokenized before still holds its words
        for batch in rows_of(batches, 256):
            scores = model.score(list(texts(batch.column("_scored"))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(scores, pa.float64())], [*carried, "score"])

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.select(*carried, F.col(text).alias("_scored")).mapInArrow(run, f"{types}, score double")
