"""Quality of texts learnt from labels, by attention over their passages.

A text is a bag of passages of which only the whole has a label.  Each passage is
encoded, gated attention decides how much it counts, and the weighted sum is
classified; all parts are trained together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.rows import ROWS
from tessera.llm.samples import about

PASSAGE_BYTES = 1024
#: Labelled texts that the model is fitted on, at most (about).
TRAINING_TEXTS = 6000
#: Lengths of the excerpts that are learnt beside the whole texts.
EXCERPTS = (16, 40, 80, 160, 320)
HIDDEN = 24
EPOCHS = 40
GRAM = 6

#: Classes of bytes: space, line end, lower case, upper case, digit, sentence mark, other mark, beyond ASCII.
CLASSES = np.full(256, 6, np.uint8)
CLASSES[[9, 11, 12, 13, 32]], CLASSES[10] = 0, 1
CLASSES[97:123], CLASSES[65:91], CLASSES[48:58] = 2, 3, 4
CLASSES[[ord(c) for c in ".,;:'\"-()?!"]], CLASSES[128:] = 5, 7
FEATURES = 8 * 8 + 2


def passage_features(text: str | None) -> np.ndarray:
    """One row per passage: frequencies of neighbouring byte classes, repetition and size.

    An empty text is one passage of zeros.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(raw):
        return np.zeros((1, FEATURES), np.float32)
    kinds = CLASSES[raw].astype(np.int64)
    passages = -(-len(raw) // PASSAGE_BYTES)
    own = np.arange(len(raw)) // PASSAGE_BYTES
    rows = np.bincount(own[1:] * 64 + kinds[:-1] * 8 + kinds[1:], minlength=passages * 64).reshape(-1, 64)
    out = np.empty((passages, FEATURES), np.float32)
    out[:, :64] = np.sqrt(rows / np.maximum(1, rows.sum(axis=1, keepdims=True)))
    grams = np.zeros(max(0, len(raw) - GRAM + 1), np.int64)
    for i in range(GRAM):
        grams = grams << 8 | raw[i:i + len(grams)]
    for p in range(passages):
        part = np.sort(grams[p * PASSAGE_BYTES:(p + 1) * PASSAGE_BYTES])
        out[p, 64] = np.mean(part[1:] == part[:-1]) if len(part) > 1 else 0
        out[p, 65] = len(part) / PASSAGE_BYTES
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class PassageAttention:
    """Gated attention over encoded passages."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, features: np.ndarray, positive: float, seed: int = 7) -> PassageAttention:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
        return cls({"mean": features.mean(axis=0), "scale": features.std(axis=0) + 1e-3,
                    "encode": draw(features.shape[1], HIDDEN), "encode_bias": np.zeros(HIDDEN),
                    "tanh": draw(HIDDEN, HIDDEN), "gate": draw(HIDDEN, HIDDEN), "attend": draw(HIDDEN),
                    "decide": draw(HIDDEN), "decide_bias": np.array(np.log(positive / (1 - positive)))})

    def run(self, x: np.ndarray, starts: np.ndarray, target: np.ndarray | None = None,
            ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Scores of the bags that begin at ``starts``; with ``target``, gradients of the loss too."""
        w = self.weights
        bag = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        x = (x - w["mean"]) / w["scale"]
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        raw = (t * g) @ w["attend"]
        a = np.exp(raw - np.maximum.reduceat(raw, starts)[bag])
        a /= np.add.reduceat(a, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        score = _sigmoid(z @ w["decide"] + w["decide_bias"])
        if target is None:
            return score, {}
        error = (score - target) / len(starts)
        dz = np.outer(error, w["decide"])[bag]
        da = (dz * h).sum(axis=1)
        draw = a * (da - np.add.reduceat(a * da, starts)[bag])
        dt, dg = draw[:, None] * w["attend"] * g * (1 - t * t), draw[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["tanh"].T + dg @ w["gate"].T) * (1 - h * h)
        return score, {"encode": x.T @ dh, "encode_bias": dh.sum(axis=0), "tanh": h.T @ dt, "gate": h.T @ dg,
                       "attend": (t * g).T @ draw, "decide": z.T @ error, "decide_bias": error.sum()}


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> PassageAttention:
    """Train on the passages and the label (0 or 1) of each text, by Adam in small batches."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = PassageAttention.fresh(np.concatenate([*bags, np.zeros((1, FEATURES), np.float32)]), share, seed)
    rng, step = np.random.default_rng(seed), 0
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    for _ in range(EPOCHS if len(bags) else 0):
        for chosen in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 128)):
            own = [bags[i] for i in chosen]
            starts = np.cumsum([0, *(len(b) for b in own[:-1])])
            _, slopes = model.run(np.concatenate(own), starts, labels[chosen])
            step += 1
            for k, slope in slopes.items():
                m, v = moments[k]
                moments[k] = m, v = 0.9 * m + 0.1 * slope, 0.999 * v + 0.001 * slope ** 2
                model.weights[k] = model.weights[k] - 0.005 * (m / (1 - 0.9 ** step)) / (
                    np.sqrt(v / (1 - 0.999 ** step)) + 1e-8) - 1e-5 * model.weights[k]
    return model


def train_quality(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> PassageAttention:
    """Fit on about ``texts`` rows of (doc_id, text, quality); rows without a label are ignored.

    An excerpt from the start of each text is learnt with it, so that short texts are
    judged by what they hold and not by their length.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, labels = (batch[c].to_pylist() for c in ("doc_id", "text", "quality"))
            short = [(x or "")[:EXCERPTS[(i or 0) % len(EXCERPTS)]] for i, x in zip(ids, texts, strict=True)]
            bags = [passage_features(x).tobytes() for x in texts + short]
            yield pa.record_batch([pa.array(ids * 2, pa.int64()), pa.array(labels * 2, pa.int32()),
                                   pa.array(bags, pa.binary())], ["doc_id", "quality", "bag"])

    known = labelled.where("quality is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.col("quality").cast("int").alias("quality"))
    rows = about(known, texts, "doc_id").mapInArrow(encode, "doc_id bigint, quality int, bag binary").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["bag"]))
    return fit([np.frombuffer(r["bag"], np.float32).reshape(-1, FEATURES) for r in rows],
               np.array([r["quality"] for r in rows], float))


def text_scores(texts: list[str | None], model: PassageAttention) -> np.ndarray:
    """How likely each whole text is a good one; null counts as empty."""
    bags = [passage_features(x) for x in texts]
    return model.run(np.concatenate(bags), np.cumsum([0, *(len(b) for b in bags[:-1])]))[0]


def score_quality(docs: DataFrame, model: PassageAttention) -> DataFrame:
    """(doc_id, score) of each text, see ``text_scores``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                yield pa.record_batch([part["doc_id"], pa.array(text_scores(part["text"].to_pylist(), model))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(score, "doc_id bigint, score double")
