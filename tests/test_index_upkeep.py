"""Cells that grow with the index, compressed vectors and learned field weights.  All rows are made up for the tests."""

import math

import numpy as np
import pytest

from listinglens.operators import compressed, field_weights, growing_cells, search
from listinglens.schemas import VECTOR_FIELDS


@pytest.fixture(scope="module")
def vectors():
    """Clusters of listings in 24 dimensions, one of them with many equal vectors."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 24))
    found = np.array([centres[i % 40] + rng.normal(size=24) * 0.4 for i in range(900)])
    found[::5] = found[0]
    return found / np.linalg.norm(found, axis=1)[:, None]


def index_of(spark, vectors):
    rows = [(i, f"HN{i}", v.tolist()) for i, v in enumerate(vectors)] + [(99_999, "none", None)]
    return spark.createDataFrame(rows, "object_id long, estate_id string, vector array<float>")


def probes_of(spark, vectors, every):
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors[::every])], "probe_id long, vector array<float>")


def recall(exact, found):
    wanted = {(r.probe_id, r.object_id) for r in exact.collect()}
    return len(wanted & {(r.probe_id, r.object_id) for r in found.collect()}) / len(wanted)


def test_only_overfilled_cells_are_cut(spark, tmp_dir, vectors, monkeypatch):
    monkeypatch.setattr(growing_cells, "CUT_TOGETHER", 150)
    index, cells, before = index_of(spark, vectors), growing_cells.GrowingCells(tmp_dir, full=30), {}
    for batch in range(4):
        part = index.where(f"object_id >= {batch * 225} and object_id < {batch * 225 + 225} or {batch} = 3 and vector is null")
        cells.append(part, batch)
        if batch == 2:
            cells.append(part, batch)  # a batch that is written again replaces itself
        now = {r.object_id: r.cell_id for r in cells.members(spark).collect()}
        sizes = {c: list(now.values()).count(c) for c in set(now.values())}
        assert len(now) == (batch + 1) * 225 and max(sizes.values()) <= 30
        assert {r.cell_id: r.members for r in cells.cells(spark).collect()} == sizes
        # Objects of a cell either all kept it or none did.
        for cell in set(before.values()):
            kept = {now[o] == cell for o, c in before.items() if c == cell}
            assert kept == {True} or len({now[o] for o, c in before.items() if c == cell}) > 1
        before = now
    assert len(sizes) <= math.ceil(len(now) / 5)
    probes = probes_of(spark, vectors, 30)
    assert recall(search.search_top_k(index, probes), cells.search(probes)) >= 0.9


def test_cuts_leave_no_part_over_full_or_tiny():
    rng = np.random.default_rng(0)
    for vectors in (rng.normal(size=(1000, 5)), np.ones((330, 3)), np.eye(7), rng.normal(size=(201, 2)) ** 3):
        sizes = np.bincount(growing_cells.cut(vectors, 100))
        assert sizes.max() <= 100 and (len(vectors) <= 100 or sizes.min() >= 25)


def test_codes_are_short_and_close(spark, tmp_dir, vectors):
    index = index_of(spark, vectors)
    compressed.write_codes(index, tmp_dir)
    codes = compressed.read_codes(spark, tmp_dir)
    rows = {r.object_id: r for r in codes.collect()}
    assert set(rows) == set(range(len(vectors))) and {len(r.code) for r in rows.values()} == {12}
    restored = np.array([rows[i].restored for i in range(len(vectors))])
    assert ((restored * vectors).sum(axis=1) / np.linalg.norm(restored, axis=1)).mean() >= 0.98
    assert rows[0].code == rows[5].code and rows[0].restored == rows[5].restored
    probes = probes_of(spark, vectors, 30)
    exact, found = search.search_top_k(index, probes), compressed.search_codes(codes, index, probes)
    assert recall(exact, found) >= 0.9
    same = {(r.probe_id, r["rank"], r.object_id, round(r.certainty, 9)) for r in exact.collect()} \
        & {(r.probe_id, r["rank"], r.object_id, round(r.certainty, 9)) for r in found.collect()}
    assert len(same) >= 0.9 * exact.count()


def test_first_pass_reads_only_codes(spark, tmp_dir, vectors):
    compressed.write_codes(index_of(spark, vectors), tmp_dir)
    plan = compressed.first_pass(compressed.read_codes(spark, tmp_dir), probes_of(spark, vectors, 300)) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<object_id:bigint,code:binary>" in plan and "vector:array" not in plan


def test_no_vectors_give_no_codes(spark, tmp_dir):
    compressed.write_codes(index_of(spark, []), tmp_dir)
    assert compressed.read_codes(spark, tmp_dir).collect() == []


def picked_by(spark, rng, wanted, probes=120, shown=8):
    """Users who choose by ``wanted`` weights among hits with random field vectors."""
    hits, outputs, asked, picks = [], [], [], []
    for p in range(probes):
        vector = rng.normal(size=24)
        asked.append((p, vector.tolist()))
        scores = []
        for place in range(1, shown + 1):
            fields = rng.normal(size=(5, 24)) + vector * rng.normal(size=(5, 1))
            number = p * 100 + place
            hits.append((p, place, number))
            outputs.append((number, *[f.tolist() for f in fields]))
            scores.append(fields @ vector / np.linalg.norm(fields, axis=1) / np.linalg.norm(vector) @ wanted)
        chance = np.exp(scores) / np.exp(scores).sum()
        picks += [(p, int(rng.choice(shown, p=chance))) for _ in range(2)]
    schema = "msg_offset long, " + ", ".join(f"{f}_vec array<float>" for f in field_weights.FIELDS)
    assert {f"{f}_vec" for f in field_weights.FIELDS} == set(VECTOR_FIELDS)
    return field_weights.choices(
        spark.createDataFrame(hits, "probe_id long, rank int, object_id long"),
        spark.createDataFrame(picks + [(0, None), (1, 70), (9999, 0)], "probe_id long, position int"),
        spark.createDataFrame(asked, "probe_id long, vector array<float>"), spark.createDataFrame(outputs + outputs[:5], schema))


def test_weights_are_the_maximum_and_rank_held_out_picks_higher(spark, tmp_dir):
    wanted = np.array([4.0, -3.0, 0.0, 0.0, 3.0])
    picked_by(spark, np.random.default_rng(5), wanted).write.mode("overwrite").parquet(tmp_dir)
    rows = spark.read.parquet(tmp_dir)
    weights, picks = field_weights.learn_weights(rows)
    assert picks == 240 and np.abs(weights - wanted).max() < 1.5
    table = rows.toPandas()
    similar, slope = table[[f"s_{f}" for f in field_weights.FIELDS]].to_numpy(), -weights
    for of_probe in table.groupby("probe_id").indices.values():
        chance = np.exp(similar[of_probe] @ weights)
        chosen = table.picks.to_numpy()[of_probe]
        slope = slope + chosen @ similar[of_probe] - chosen.sum() * (chance / chance.sum() @ similar[of_probe])
    assert np.abs(slope).max() < 1e-6
    places = {r.weights: r.mean_place for r in field_weights.compare_weights(rows).collect()}
    assert places["learned"] < places["equal"]


def test_no_picks_give_zero_weights(spark, tmp_dir):
    picked_by(spark, np.random.default_rng(5), np.zeros(5), probes=2).limit(0).write.mode("overwrite").parquet(tmp_dir)
    weights, picks = field_weights.learn_weights(spark.read.parquet(tmp_dir))
    assert picks == 0 and not weights.any()
