"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE`` words.  Every passage is
encoded by its form (repetition, letter case, symbols, word lengths); a
gated attention layer learns, from document labels alone, which passages
tell, and the score comes from the attention-weighted mean passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .logistic import sigmoid
from .samples import labelled_sample
from .tables import python_ready

SAMPLE = 4_000
PASSAGE = 128
HIDDEN = 8
STEPS = 400

# Kind of each byte: letter, capital, digit, space, punctuation, symbol or part of a longer character.
_KIND = bytes(
    ord("s") if b in b" \t\n\r\x0b\x0c" else ord("d") if 48 <= b <= 57 else ord("u") if 65 <= b <= 90
    else ord("l") if 97 <= b <= 122 else ord("m") if b > 127 else ord("p") if b in b".,;:'\"()-" else ord("y")
    for b in range(256))


def encode_passages(text: str | None) -> np.ndarray:
    """One row of features per passage; an empty text has one row of zeros."""
    words = (text or "").split()
    rows = []
    for i in range(0, len(words), PASSAGE):
        part = words[i:i + PASSAGE]
        n = len(part)
        body = " ".join(part)
        raw = body.encode("utf-8", "surrogatepass").translate(_KIND)
        size = len(raw)
        distinct = len(set(part))
        repeats = sum(map(str.__eq__, part, part[1:]))
        rows.append((
            1.0, distinct / n, repeats / n, np.log(size / n) / 3, raw.count(b"u") / size, raw.count(b"d") / size,
            raw.count(b"p") * 5 / size, raw.count(b"y") * 3 / size, raw.count(b"ys") * 3 / n, raw.count(b"yy") * 3 / n,
            raw.count(b"sys") * 3 / n, raw.count(b"su") / n, min(n, 64) / 64, max(map(len, part)) / 40))
    return np.minimum(np.array(rows or [(0.0,) * 14]), 4.0)


@dataclass
class QualityModel:
    """Attention and output weights, with the scale of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def scores(self, texts: pd.Series) -> np.ndarray:
        bags = [encode_passages(t) for t in texts]
        if not bags:
            return np.empty(0)
        owner = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        return _forward(_scaled(np.vstack(bags), self.mean, self.scale), owner, len(bags), self.weights)["score"]


def _scaled(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Features in standard units; outliers count as far out, in training and scoring alike."""
    return np.clip((features - mean) / scale, -8, 8)


def _forward(x: np.ndarray, owner: np.ndarray, n: int, w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Score of each bag, with the values that the gradient needs."""
    seen, gate = np.tanh(x @ w["seen"]), sigmoid(x @ w["gate"])
    energy = np.clip((seen * gate) @ w["attend"], -20, 20)
    raised = np.exp(energy)
    attention = raised / np.bincount(owner, raised, n)[owner]
    bag = np.stack([np.bincount(owner, attention * column, n) for column in x.T], axis=1)
    hidden = np.tanh(bag @ w["mix"] + w["shift"])
    return {"seen": seen, "gate": gate, "attention": attention, "bag": bag, "hidden": hidden,
            "score": sigmoid(hidden @ w["out"] + w["bias"])}


def fit_quality(bags: list[np.ndarray], labels: np.ndarray, steps: int = STEPS) -> QualityModel:
    """Fit the attention model by gradient steps (Adam) on the log loss."""
    x, owner, n = np.vstack(bags), np.repeat(np.arange(len(bags)), [len(b) for b in bags]), len(bags)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = _scaled(x, mean, scale)
    rng, d = np.random.default_rng(5), x.shape[1]
    w = {"seen": rng.normal(0, 0.3, (d, HIDDEN)), "gate": rng.normal(0, 0.3, (d, HIDDEN)),
         "attend": rng.normal(0, 0.3, HIDDEN), "mix": rng.normal(0, 0.3, (d, HIDDEN)), "shift": np.zeros(HIDDEN),
         "out": rng.normal(0, 0.3, HIDDEN), "bias": np.zeros(1)}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for t in range(1, steps + 1):
        f = _forward(x, owner, n, w)
        error = (f["score"] - labels) / n
        inner = error[:, None] * w["out"] * (1 - f["hidden"] ** 2)
        pull = inner @ w["mix"].T
        each = (pull[owner] * x).sum(axis=1)
        energy = f["attention"] * (each - np.bincount(owner, f["attention"] * each, n)[owner])
        both = energy[:, None] * w["attend"]
        slope = {"seen": x.T @ (both * f["gate"] * (1 - f["seen"] ** 2)),
                 "gate": x.T @ (both * f["seen"] * f["gate"] * (1 - f["gate"])),
                 "attend": (f["seen"] * f["gate"]).T @ energy, "mix": f["bag"].T @ inner, "shift": inner.sum(axis=0),
                 "out": f["hidden"].T @ error, "bias": np.array([error.sum()])}
        for k in w:
            g = slope[k] + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            w[k] = w[k] - 0.03 * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.999**t)) + 1e-8)
    return QualityModel(mean, scale, w)


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit the model on at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``.  Passages are encoded in the
    tasks; only their features come to the driver.  Without labels every
    text scores one half.
    """
    python_ready(docs.sparkSession)
    rows = labelled_sample(docs, labels, "quality", sample).mapInPandas(_encoded, "features binary, label int").collect()
    if not rows:
        blank = encode_passages("")
        return fit_quality([blank], np.array([0.5]), steps=1)
    bags = [np.frombuffer(r["features"]).reshape(-1, 14) for r in rows]
    return fit_quality(bags, np.array([float(r["label"]) for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row.

    Null and empty texts are scored as one blank passage.  Rows that repeat
    an id, or have none, are each scored.  An empty table gives an empty
    result; other columns are ignored.
    """
    python_ready(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(batch["text"])})

    return source.mapInPandas(run, "doc_id long, score double")


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"features": [encode_passages(t).tobytes() for t in batch["text"]], "label": batch["label"]})
