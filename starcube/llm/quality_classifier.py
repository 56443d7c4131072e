"""Text quality by attention-based multiple-instance learning.

Only whole documents carry labels, but what spoils a document may sit in a few
of its passages. Every passage is encoded as a vector; gated attention, learned
from the document labels alone, weighs the passages, and the weighted sum of
their representations is scored.

The model is a few thousand numbers. It is fitted on the driver over a bounded
sample of labelled documents and then scores all documents inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcube.llm.batches import portions, texts_of

PASSAGE_WORDS = 64
TRAINING_DOCUMENTS = 4_000
TRAINING_PASSAGES = 256
BATCH_BYTES = 3_000_000
HASHED_WORDS = 48
HIDDEN, GATES = 24, 12

#: Byte classes: each ASCII sign that is no letter or digit has one of its own.
_CLASS = np.zeros(256, np.int64)
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[128:] = 1, 2, 3, 4
_SIGNS = [c for c in range(33, 127) if not chr(c).isalnum()]
_CLASS[_SIGNS] = np.arange(5, 5 + len(_SIGNS))
CLASSES = 5 + len(_SIGNS)
FEATURES = CLASSES + HASHED_WORDS + 4


def encode_passages(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(features of each passage, number of passages of each text); an empty text is one empty passage."""
    split = [t.split() for t in texts]
    n_words = np.array([len(x) for x in split], np.int64)
    n_passages = np.maximum(1, -(-n_words // PASSAGE_WORDS))
    total = int(n_passages.sum())
    words = [w for x in split for w in x]
    out = np.zeros((total, FEATURES), np.float32)
    if not words:
        return out, n_passages
    inside = np.arange(len(words)) - np.repeat(np.cumsum(n_words) - n_words, n_words)
    passage = np.repeat(np.cumsum(n_passages) - n_passages, n_words) + inside // PASSAGE_WORDS
    count = np.maximum(1, np.bincount(passage, minlength=total))
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = _CLASS[np.frombuffer(b"".join(words), np.uint8)]
    classes = np.bincount(np.repeat(passage, sizes) * CLASSES + letters, minlength=total * CLASSES).reshape(total, CLASSES)
    out[:, :CLASSES] = np.sqrt(classes / np.maximum(1, classes.sum(1, keepdims=True)))
    coded = pa.array(words, pa.binary()).dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    slot = np.fromiter((xxhash.xxh32_intdigest(w.lower()) % HASHED_WORDS for w in coded.dictionary.to_pylist()), np.int64)[code]
    hashed = np.bincount(passage * HASHED_WORDS + slot, minlength=total * HASHED_WORDS).reshape(total, HASHED_WORDS)
    out[:, CLASSES : CLASSES + HASHED_WORDS] = np.sqrt(hashed / count[:, None])
    kinds = np.bincount(np.unique(passage * len(coded.dictionary) + code) // len(coded.dictionary), minlength=total)
    again = np.bincount(passage[1:][code[1:] == code[:-1]], minlength=total)
    out[:, -4:] = np.stack([kinds / count, again / count, np.bincount(passage, sizes, total) / count / 8, np.log1p(count) / 4], axis=1)
    return out, n_passages


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageAttention:
    """Encoder, gated attention and classifier; ``weights`` by name."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
        """Every intermediate result for documents of ``sizes`` passages each; ``score`` is the last."""
        w, starts = self.weights, np.cumsum(sizes) - sizes
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        t, s = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        e = (t * s) @ w["attend"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
        a = e / np.repeat(np.add.reduceat(e, starts), sizes)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "score": _sigmoid(z @ w["out"] + w["out_0"])}


def fit(x: np.ndarray, sizes: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.01, decay: float = 1e-3) -> PassageAttention:
    """Fit on all given documents at once (Adam on the log loss).

    Without any document, or with one label only, every score is the share of label 1 (0.5 of none).
    """
    rng = np.random.default_rng(0)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_0": (HIDDEN,), "tanh": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "attend": (GATES,), "out": (HIDDEN,), "out_0": ()}
    w = {k: np.asarray(rng.normal(0, 1 / np.sqrt(max(1, s[0] if s else 1)), s)) for k, s in shapes.items()}
    w["encode_0"], w["out_0"] = np.zeros(HIDDEN), np.zeros(())
    if len(np.unique(labels)) < 2:
        share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
        w["out"], w["out_0"] = np.zeros(HIDDEN), np.asarray(np.log(share / (1 - share)))
        return PassageAttention(np.zeros(FEATURES), np.ones(FEATURES), w)
    model = PassageAttention(x.mean(0), x.std(0) + 0.02, w)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    starts = np.cumsum(sizes) - sizes
    for step in range(1, steps + 1):
        f = model.forward(x, sizes)
        h, a = f["h"], f["a"]
        d_score = (f["score"] - labels) / len(labels)
        d_z = np.repeat(d_score[:, None] * w["out"], sizes, axis=0)
        d_a = (d_z * h).sum(1)
        d_e = a * (d_a - np.repeat(np.add.reduceat(a * d_a, starts), sizes))
        d_t = d_e[:, None] * w["attend"] * f["s"] * (1 - f["t"] ** 2)
        d_s = d_e[:, None] * w["attend"] * f["t"] * f["s"] * (1 - f["s"])
        d_h = (a[:, None] * d_z + d_t @ w["tanh"].T + d_s @ w["gate"].T) * (1 - h**2)
        slope = {
            "encode": f["x"].T @ d_h, "encode_0": d_h.sum(0), "tanh": h.T @ d_t, "gate": h.T @ d_s,
            "attend": (f["t"] * f["s"]).T @ d_e, "out": f["z"].T @ d_score, "out_0": d_score.sum(),
        }
        for k, g in slope.items():
            g = g + decay * w[k] * (k in ("encode", "out"))
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return model


def train(documents: DataFrame, labels: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", limit: int = TRAINING_DOCUMENTS, passages: int = TRAINING_PASSAGES) -> PassageAttention:
    """Fit on at most ``limit`` labelled documents of those that ``usable`` allows, in the order of their ids' hashes.

    A longer document takes part with ``passages`` passages, spread evenly from
    its first to its last, so what the driver fits on is bounded. Scores always
    cover all passages. A document that is labelled twice counts twice.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & usable).select(F.col(id_col).alias("__id"), F.col(label_col).cast("long").alias("label"))
    chosen = known.orderBy(F.xxhash64("__id"), "label").limit(limit)
    texts = documents.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("__doc"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("__doc") == F.col("__id"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in portions(batches, "text", BATCH_BYTES):
            x, sizes = encode_passages(texts_of(some, "text"))
            parts = np.split(x, np.cumsum(sizes)[:-1])
            parts = [p if len(p) <= passages else p[np.linspace(0, len(p) - 1, passages).astype(np.int64)] for p in parts]
            yield pa.RecordBatch.from_arrays([some.column("label"), pa.array([p.tobytes() for p in parts], pa.binary())], names=["label", "x"])

    found = rows.select("label", "text").mapInArrow(encode, "label long, x binary").collect()
    found.sort(key=lambda r: (bytes(r.x), r.label))
    x = [np.frombuffer(r.x, np.float32).reshape(-1, FEATURES) for r in found]
    return fit(np.concatenate(x) if x else np.zeros((0, FEATURES), np.float32), np.array([len(p) for p in x], np.int64), np.array([r.label for r in found]))


def score(documents: DataFrame, model: PassageAttention, text_col: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``documents`` (or only the columns ``keep``) with ``score``: how likely label 1 is.

    Every document gets a score; a null text counts as an empty one. A column
    named ``score`` is replaced.
    """
    names = [c for c in (documents.columns if keep is None else keep) if c != "score"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, text_col, BATCH_BYTES):
            if part.num_rows:
                scores = model.forward(*encode_passages(texts_of(part, text_col)))["score"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), pa.array(scores, pa.float64())], names=[*names, "score"])

    schema = T.StructType([*documents.select(*names).schema.fields, T.StructField("score", T.DoubleType())])
    return documents.mapInArrow(apply, schema)
