"""Photos that listings share, and the flats they offer.  All pictures are made for the tests."""

import random
import struct
import zlib

import numpy as np
import pytest
from listinglens.operators import photos
from listinglens.operators.components import connected_components


def png(pixels):
    """A PNG of an array of height x width x (3 or 4) values."""
    height, width, channels = pixels.shape
    chunk = lambda kind, body: struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    rows = b"".join(b"\0" + row.astype(np.uint8).tobytes() for row in pixels)
    head = struct.pack(">IIBBBBB", width, height, 8, {3: 2, 4: 6}[channels], 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


@pytest.fixture(scope="module")
def flat():
    return np.random.default_rng(4).integers(30, 220, (8, 8, 3)).repeat(2, 0).repeat(3, 1)


def test_copies_are_found_in_any_size_and_brightness(spark, flat):
    see_through = np.concatenate([flat, np.full((16, 24, 1), 40)], axis=2)
    bodies = {
        1: ("HN1", png(flat)), 2: ("HN2", png(flat.repeat(2, 0).repeat(2, 1))), 3: ("HN3", png(flat + 9)),
        4: ("HN4", png(flat + 20)), 5: ("HN1", png(flat)), 6: ("HN6", png(see_through)), 7: ("HN7", png(flat)[:300]),
        8: ("HN8", None), 9: ("HN9", b""), 10: ("HN10", b"<html>"), 11: ("HN11", png(flat[:7])), -12: ("HN5 ", png(flat))}
    table = spark.createDataFrame([(i, e, b) for i, (e, b) in bodies.items()], "photo_id long, estate_id string, content binary")
    bright = photos.photo_brightness(table)
    cells = {r.photo_id: r.cells for r in bright.collect()}
    assert set(cells) == {1, 2, 3, 4, 5, 6, -12}
    assert np.allclose(cells[1], (flat[::2, ::3] @ [0.299, 0.587, 0.114]).ravel())
    found = {(r.photo_id, r.other_photo_id): r for r in photos.find_reused_photos(bright).collect()}
    same = [-12, 1, 2, 5, 6]
    assert set(found) == ({(a, b) for a in same for b in same if a < b} - {(1, 5)}) | {(-12, 3), (1, 3), (2, 3), (3, 5), (3, 6)}
    assert found[(3, 5)].estate_id == "HN3" and abs(found[(3, 5)].distance - 9) < 1e-9
    flats = {r.estate_id: r for r in photos.group_same_flats(
        table, bright, spark.createDataFrame([("HN3", "$5"), ("HN99", "$1")], "id string, price string")).collect()}
    assert {e for e, r in flats.items() if r.flat_id == "HN1"} == {"HN1", "HN2", "HN3", "HN5 ", "HN6"}
    assert flats["HN3"].price == "$5" and flats["HN2"].price is None
    assert flats["HN3"].offers == 5 and flats["HN4"].offers == 1 and flats["HN8"].flat_id == "HN8"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_pairs_equal_a_comparison_of_all_photos(spark, data_root, folder):
    table = spark.read.parquet(f"{data_root}/{folder}/listing_photos.parquet")
    rows = photos.photo_brightness(table)
    known, expected = sorted(rows.collect(), key=lambda r: r.photo_id), {}
    for i, a in enumerate(known):
        for b in known[i + 1:]:
            distance = max(abs(x - y) for x, y in zip(a.cells, b.cells))
            if distance <= 40 and a.estate_id != b.estate_id:
                expected[a.photo_id, b.photo_id] = (a.estate_id, b.estate_id, distance)
    got = {(r.photo_id, r.other_photo_id): (r.estate_id, r.other_estate_id, r.distance)
           for r in photos.find_reused_photos(rows, 40.0).collect()}
    assert got == expected and expected


def test_no_photos(spark):
    none = spark.createDataFrame([], "photo_id long, estate_id string, content binary")
    bright = photos.photo_brightness(none)
    assert photos.find_reused_photos(bright).collect() == []
    assert photos.group_same_flats(none, bright, spark.createDataFrame([], "id string, price string")).collect() == []


@pytest.mark.parametrize("kind", ["long", "string"])
def test_components_equal_a_search(spark, kind):
    rng = random.Random(2)
    # Two crowded nodes, a long path, a few scattered edges, repeats and loops.
    edges = [(0, n) for n in range(1, 1500)] + [(5000, n) for n in range(2000, 3400)] + [(n, n + 1) for n in range(6000, 6080)]
    edges += [(rng.randrange(7000, 7400), rng.randrange(7000, 7400)) for _ in range(150)] + [(9, 9), (0, 1)]
    if kind == "string":
        edges = [(f"n{a}", f"n{b}") for a, b in edges]
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    expected, seen = {}, set()
    for start in sorted(near):
        group, todo = set(), [start] if start not in seen else []
        while todo:
            node = todo.pop()
            if node not in group:
                group.add(node)
                todo += near[node]
        seen |= group
        expected |= {node: min(group) for node in group} if len(group) > 1 else {}
    rows = [(*e, 1) for e in edges] + [(None, edges[0][0], 1)]
    got = connected_components(spark.createDataFrame(rows, f"a {kind}, b {kind}, u int")).collect()
    assert len(got) == len(expected) and {r.node: r.component for r in got} == expected


def test_photos_are_told_apart_by_cells_that_differ_from_each_other(spark):
    # Four neighbouring cells vary most but always alike; the others vary each in its own way.
    rng = np.random.default_rng(6)
    cells = rng.uniform(80, 170, (300, 64))
    cells[:, 8:12] = rng.uniform(0, 250, (300, 1))
    classes = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(cells)], "rep long, cells array<double>")
    chosen = photos._telling_cells(classes)
    assert len(set(chosen)) == photos.COMPARED_CELLS and len(set(chosen) & {8, 9, 10, 11}) == 1
