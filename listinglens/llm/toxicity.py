"""Toxicity of whole texts by a weighted clause grammar.

The grammar (``clause_grammar``) scores clauses, not single words.  Its
insult terminals are a short built-in list plus words and word beginnings
learned from labels: those that occur in toxic documents far more often
than in others.  A document's score comes from the weights of its matched
clauses through a logistic curve that is fitted on the same sample.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .clause_grammar import INSULT, INSULTS, OTHER, SYMBOLS, WORD, clause_weight, clauses
from .logistic import fit_logistic, sigmoid
from .samples import labelled_sample
from .tables import python_ready, stored

SAMPLE = 10_000
TERMS = 5_000
STEMS = range(4, 8)
LEAST_DOCUMENTS = 3


@dataclass
class ToxicityModel:
    """Insult terms with weights, and the curve from clause weights to a score."""

    terms: dict[str, float]
    curve: tuple[float, ...] = (1.0, 1.0, -3.0)
    known: dict[str, tuple[str, float]] = field(default_factory=dict)

    def __getstate__(self):
        return {"terms": self.terms, "curve": self.curve, "known": {}}

    def symbol(self, word: str) -> tuple[str, float]:
        found = self.known.get(word)
        if found is None:
            kind = SYMBOLS.get(word)
            weight = 0.0 if kind else max(map(self.terms.get, _terms(word), [0.0] * (2 + len(STEMS))))
            found = (kind, 0.0) if kind else (INSULT, weight) if weight else (OTHER, 0.0)
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[word] = found
        return found

    def features(self, text: str) -> tuple[float, float]:
        """Summed and greatest clause weight, on a log scale."""
        total = most = 0.0
        for words in clauses(text or ""):
            symbols = [s for s in map(self.symbol, words) if s[0] is not OTHER]
            if symbols:
                weight = clause_weight(symbols)
                total, most = total + weight, max(most, weight)
        return math.log1p(total), math.log1p(most)

    def scores(self, texts: pd.Series) -> np.ndarray:
        found = np.array([self.features(t) for t in texts]).reshape(len(texts), 2)
        return sigmoid(found @ np.array(self.curve[:2]) + self.curve[2])


def _terms(word: str) -> list[str]:
    """The word itself and its beginnings, marked as such."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn insult terms and the score curve from at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``.  Without labels of both kinds,
    the built-in words and curve are used.
    """
    python_ready(docs.sparkSession)
    known = {word: 1.0 for word in INSULTS.split()}
    rows = stored(labelled_sample(docs, labels, "toxic", sample), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(known)
    counts = rows.mapInPandas(_count_terms, "term string, toxic long, other long").groupBy("term") \
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    lift = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    # Terms must be rare outside toxic documents: at most a tenth of the documents that hold them.
    strong = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("other") * 9 <= F.col("toxic"))) \
        .withColumn("evidence", F.col("toxic") * lift).orderBy(F.desc("evidence"), "term").limit(TERMS)
    learned = {r["term"]: min(1.0, r["toxic"] / (r["toxic"] + 4 * r["other"] + 2)) for r in strong.collect()}
    model = ToxicityModel(learned | known)
    found = rows.mapInPandas(_featuriser(model), "total double, most double, label int").toPandas()
    model.curve = tuple(fit_logistic(found[["total", "most"]].to_numpy(), found["label"].to_numpy()))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row.

    Null and empty texts have no clause and get the score of a harmless
    text.  Rows that repeat an id, or have none, are each scored.  An empty
    table gives an empty result; other columns are ignored.
    """
    python_ready(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(batch["text"])})

    return source.mapInPandas(run, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    python_ready(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts))

    return docs.where(score(F.col(text_col).cast("string")) < threshold)


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents of each kind that hold a term, counted in each task first."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch["text"], batch["label"]):
            counts[label].update({t for w in set(WORD.findall(text.lower())) for t in _terms(w)})
    terms = list(counts[1].keys() | counts[0].keys())
    for i in range(0, len(terms), 50_000):
        part = terms[i:i + 50_000]
        yield pd.DataFrame({"term": part, "toxic": [counts[1][t] for t in part], "other": [counts[0][t] for t in part]})


def _featuriser(model: ToxicityModel):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([model.features(t) for t in batch["text"]]).reshape(len(batch), 2)
            yield pd.DataFrame({"total": found[:, 0], "most": found[:, 1], "label": batch["label"]})

    return run
