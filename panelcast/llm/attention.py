"""Classify the quality of texts by attention over their passages.

Labels belong to whole texts, while what makes a text bad may fill only part of
it.  So a text is a bag of passages (multiple-instance learning):

- an *encoder* turns every passage into a small vector, from how often kinds of
  characters follow one another and how much its words repeat;
- a *gate* gives each passage a weight, ``softmax(w . (tanh(V h) * sigmoid(U h)))``;
- the weighted sum of the vectors is scored by a logistic unit.

All three parts are learnt together from document labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import bytes_of, texts

PASSAGE_WORDS = 64
MOST_LABELLED = 2500  # labelled texts of each class the model is fitted on
MOST_PASSAGES = 32  # passages of a labelled text it is fitted on, spread evenly over the text
BYTES_AT_ONCE = 1 << 20

KINDS = [b" ", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", bytes(range(128, 256)), b".", b",", b"!?", b";:", b"'\"`", b"-_/", b"()[]{}", b"|", b"#*", b"$%&@"]
_KIND = np.full(256, len(KINDS), np.uint8)
for _number, _members in enumerate(KINDS):
    _KIND[list(_members)] = _number
N_KINDS = len(KINDS) + 1
N_FEATURES = N_KINDS**2 + 4
_PARTS = ("encoder", "shift", "v", "u", "w", "top", "bias")


def describe(batch: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the number of passages of each text.

    A text without words is one passage whose features are all zero.
    """
    split = [t.split() for t in batch]
    count = np.array([max(1, -(-len(w) // PASSAGE_WORDS)) for w in split], np.int64)
    passages = [w[i : i + PASSAGE_WORDS] for w in split for i in range(0, max(1, len(w)), PASSAGE_WORDS)]
    joined = [b" ".join(p) + b" " for p in passages]
    size = np.fromiter(map(len, joined), np.int64, len(joined))
    kind = _KIND[np.frombuffer(b"".join(joined), np.uint8)].astype(np.int64)
    owner = np.repeat(np.arange(len(joined)), size)
    inside = np.flatnonzero(owner[1:] == owner[:-1])
    code = owner[inside] * N_KINDS**2 + kind[inside] * N_KINDS + kind[inside + 1]
    out = np.zeros((len(passages), N_FEATURES), np.float32)
    follows = np.bincount(code, minlength=len(passages) * N_KINDS**2).reshape(len(passages), -1)
    out[:, : N_KINDS**2] = np.sqrt(follows / np.maximum(size - 1, 1)[:, None])
    n = np.fromiter(map(len, passages), np.int64, len(passages))
    some = np.maximum(n, 1)
    out[:, -4] = np.where(n > 0, 1 - np.fromiter((len(set(p)) for p in passages), np.int64, len(passages)) / some, 0)
    out[:, -3] = np.fromiter((sum(map(bytes.__eq__, p, p[1:])) for p in passages), np.int64, len(passages)) / some
    out[:, -2] = np.minimum((size - n) / some / 10, 3)
    out[:, -1] = np.log1p(n) / np.log1p(PASSAGE_WORDS)
    return out, count


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gate and scoring unit, as named arrays."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts

    def forward(self, features: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
        """Every step from passages to scores; ``count`` says how many passages each text has."""
        p, begin = self.parts, np.cumsum(count) - count
        h = np.tanh(features @ p["encoder"] + p["shift"])
        t, g = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        energy = (t * g) @ p["w"]
        weight = np.exp(energy - np.repeat(np.maximum.reduceat(energy, begin), count))
        weight /= np.repeat(np.add.reduceat(weight, begin), count)
        pooled = np.add.reduceat(weight[:, None] * h, begin)
        return {"h": h, "t": t, "g": g, "weight": weight, "pooled": pooled, "score": _sigmoid(pooled @ p["top"] + p["bias"])}

    def backward(self, features: np.ndarray, count: np.ndarray, error: np.ndarray, f: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Gradient of every part, from the error of each text's score."""
        p, begin, each = self.parts, np.cumsum(count) - count, np.repeat(error, count)
        h, t, g, weight = f["h"], f["t"], f["g"], f["weight"]
        pull = each * (h @ p["top"])
        energy = weight * (pull - np.repeat(np.add.reduceat(weight * pull, begin), count))
        into_v = energy[:, None] * p["w"] * g * (1 - t**2)
        into_u = energy[:, None] * p["w"] * t * g * (1 - g)
        into_h = (each * weight)[:, None] * p["top"] + into_v @ p["v"].T + into_u @ p["u"].T
        into_h *= 1 - h**2
        return {
            "encoder": features.T @ into_h,
            "shift": into_h.sum(axis=0),
            "v": h.T @ into_v,
            "u": h.T @ into_u,
            "w": energy @ (t * g),
            "top": error @ f["pooled"],
            "bias": error.sum(keepdims=True),
        }


def fit(features: Sequence[np.ndarray], label: np.ndarray, width: int = 16, gate: int = 8, least_steps: int = 1500, batch: int = 64, rate: float = 0.005, decay: float = 1e-4, seed: int = 1) -> AttentionModel:
    """Train on one feature array for each text, both classes weighing the same."""
    rng, label = np.random.default_rng(seed), np.asarray(label, float)
    shapes = {"encoder": (N_FEATURES, width), "shift": (width,), "v": (width, gate), "u": (width, gate), "w": (gate,), "top": (width,), "bias": (1,)}
    parts = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("shift", "bias") else np.zeros(s) for k, s in shapes.items()}
    if not 0 < label.sum() < len(label):
        sure = 0.0 if not len(label) else 30.0 if label.all() else -30.0
        return AttentionModel({k: np.zeros(s) for k, s in shapes.items()} | {"bias": np.array([sure])})
    model, mean, square = AttentionModel(parts), {k: 0.0 for k in _PARTS}, {k: 0.0 for k in _PARTS}
    balance = np.where(label == 1, 0.5 / label.mean(), 0.5 / (1 - label.mean()))
    step = 0
    while step < max(least_steps, 10 * len(label) // batch):
        order = rng.permutation(len(label))
        for lo in range(0, len(order), batch):
            rows = order[lo : lo + batch]
            x, count = np.concatenate([features[r] for r in rows]), np.array([len(features[r]) for r in rows])
            f = model.forward(x, count)
            slopes = model.backward(x, count, balance[rows] * (f["score"] - label[rows]) / len(rows), f)
            step += 1
            for k in _PARTS:
                slope = slopes[k] + (0 if k in ("shift", "bias") else decay * parts[k])
                mean[k] = 0.9 * mean[k] + 0.1 * slope
                square[k] = 0.999 * square[k] + 0.001 * slope**2
                parts[k] -= rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED, most_passages: int = MOST_PASSAGES, key: str = "doc_id", text: str = "text") -> AttentionModel:
    """Fit on at most ``most`` labelled texts of each class, chosen by a hash of the key.

    Of a text of more than ``most_passages`` passages, that many at equal
    distances are used.  ``labels`` has ``key`` and ``quality``; rows with a null
    in either are ignored.
    """
    labels = labels.select(F.col(key), F.col("quality").cast("int").alias("quality")).filter(F.col("quality").isin(0, 1) & F.col(key).isNotNull())
    # Labels of texts that are not in ``docs`` must not use up the sample.
    present = labels.join(docs.select(key), key, "left_semi")
    chosen = [present.filter(F.col("quality") == c).orderBy(F.xxhash64(key), key).limit(most) for c in (0, 1)]
    # Two ids and labels per class: the bound is ``most``.
    rows = docs.select(key, text).join(F.broadcast(chosen[0].unionAll(chosen[1])), key)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytes_of(batches, 1, BYTES_AT_ONCE):
            x, count = describe(list(texts(batch.column(1))))
            ends, packed = np.cumsum(count), []
            for end, n in zip(ends, count):
                used = np.unique(np.linspace(0, n - 1, min(n, most_passages)).astype(int))
                packed.append(x[end - n + used].astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(packed, pa.binary())], [key, "quality", "passages"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, quality int, passages binary"
    sample = rows.select(key, text, "quality").mapInArrow(run, schema).sort(key, "quality", "passages").toLocalIterator()
    features, label = [], []
    for row in sample:
        features.append(np.frombuffer(row["passages"], np.float16).reshape(-1, N_FEATURES).astype(np.float32))
        label.append(row["quality"])
    return fit(features, np.array(label))


def quality_scores(docs: DataFrame, model: AttentionModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for better texts) of every row.

    Every passage of a text is read.  Null and wordless texts are scored like a
    single passage without words.  Repeated rows are each scored, and other
    columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytes_of(batches, 1, BYTES_AT_ONCE):
            scores = model.forward(*describe(list(texts(batch.column(1)))))["score"]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [key, "score"])

    return docs.select(key, text).mapInArrow(run, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
