"""What classifiers are given, in training and scoring.  All texts are made up for the tests."""

import numpy as np
import pandas as pd

from listinglens.llm import quality
from listinglens.llm.samples import labelled_sample


def test_documents_may_have_columns_named_like_those_of_the_sample(spark):
    docs = spark.createDataFrame([(1, "a", 5, 6), (2, None, 5, 6), (3, "c", 5, 6)], "doc_id long, text string, label int, _id long")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1)], "doc_id long, quality int")
    assert {tuple(r) for r in labelled_sample(docs, labels, "quality", 10).collect()} == {(1, "a", 1), (2, "", 0)}


def test_outliers_score_as_they_were_trained():
    plain = ["The house has a large garden and two rooms."] * 200
    bags = [quality.encode_passages(t) for t in plain]
    model = quality.fit_quality(bags + [quality.encode_passages("")], np.array([1.0] * 200 + [0.0]))
    # Only one text in 201 is empty, so its features lie far out.
    assert model.scores(pd.Series([""]))[0] < 0.5 < model.scores(pd.Series(plain[:1]))[0]
