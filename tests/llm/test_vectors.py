"""Hard negatives and similar vectors against a comparison of all vectors."""

import numpy as np
import pytest

from listinglens.llm import hard_negatives, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, rank int, rep long, score double"


def table(spark, rows):
    """Vectors beside columns whose names clash with those used inside."""
    return spark.createDataFrame([(i, v, label, "x", 1, 2, 0.5) for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Clusters of near copies, equal vectors, ties, and vectors that can't be used."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = [centres[i % 12] + rng.normal(size=8) * rng.choice([0.02, 0.08, 0.4]) for i in range(420)]
    found = [(i, v.astype(np.float32).tolist(), int(rng.integers(3))) for i, v in enumerate(vectors)]
    same = found[7][1]
    found += [(500 + i, same, 1) for i in range(30)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1.0, 2.0], same]
    return found + [(600 + i, v, 1) for i, v in enumerate(odd[:-1])] + [(650, same, None)]


def usable(rows):
    return [(i, np.array(v, float), label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]


def linked_groups(rows, cosine):
    known = [(i, v / np.linalg.norm(v), label) for i, v, label in usable(rows) if v.any()]
    part, links = {r[0]: r[0] for r in rows}, {r[0]: 0 for r in rows}
    for i, v, label in known:
        for j, w, other in known:
            if i < j and label == other and len(v) == len(w) and v @ w >= cosine:
                links[i] += 1
                links[j] += 1
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = {k: new if p == old else p for k, p in part.items()}
    return {(i, links[i], part[i], part[i] == i) for i in part}


@pytest.mark.parametrize("tile, cosine", [(2048, 0.98), (16, 0.98), (16, 0.9)])
def test_links_equal_a_comparison_of_all_vectors(spark, rows, monkeypatch, tile, cosine):
    monkeypatch.setattr(similar_vectors, "TILE", tile)
    got = similar_vectors.similar_vectors(table(spark, rows + rows[:3]), cosine).collect()
    expected = linked_groups(rows, cosine)
    assert sum(not r[3] for r in expected) > 100
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def mined(rows, anchors):
    whole = [(i, np.floor(np.pad(v, (0, 8 - len(v))) * 256).astype(int), label) for i, v, label in usable(rows)]
    found = set()
    for a, vector, label in whole:
        scores = sorted((-int(vector @ v), i, other == label) for i, v, other in whole if i != a) if a in anchors else []
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            inside = [(s, i) for s, i, same in scores if not same and 50 * -p <= 100 * -s <= 95 * -p][:3]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside, 1)}
    return found


@pytest.mark.parametrize("block, chunk", [(16_384, 16_384), (60, 7)])
def test_negatives_equal_a_comparison_of_all_vectors(spark, rows, monkeypatch, block, chunk):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "CHUNK", chunk)
    vectors = table(spark, rows + rows[:3])
    expected = mined(rows, {i for i, _, _ in rows if i % 9 == 0})
    got = hard_negatives.hard_negatives(vectors, vectors.where("vec_id % 9 = 0")).collect()
    assert len(expected) > 100
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_anchors_stop_before_they_have_read_everything():
    """In few dimensions most candidates are never scored."""
    import pandas as pd

    rng = np.random.default_rng(1)
    values = np.floor(rng.normal(size=(4000, 2)) * 256)
    lists = hard_negatives._Lists(pd.DataFrame({"id": range(4000), "label": [0] * 4000, "vector": list(values)}), 2)
    anchor = pd.DataFrame({"id": [-1], "label": [0], "vector": [[300.0, -200.0]],
                           "windows": [[{"positive_id": None, "positive_score": None}]]})
    best = hard_negatives._search(lists, anchor, 2, True, 5)
    scores = values @ [300, -200]
    assert best["id"].tolist() == np.argsort(-scores)[:5].tolist()
    lists.steps = lists.steps[:5]
    assert sum(len(step[0]) for step in lists.steps) < 2000
    assert hard_negatives._search(lists, anchor, 2, True, 5)["id"].tolist() == best["id"].tolist()


def test_empty_tables(spark):
    none = table(spark, [])
    assert similar_vectors.similar_vectors(none).collect() == []
    assert hard_negatives.hard_negatives(none, none).collect() == []
