"""Corpus operations against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from listinglens.llm import (benchmark_leaks, chat_format, disclosure, domain_mix, exact_copies, hash_tree, jobs,
                             license_scan, near_copies, quality, set_sketch, shingles, toxicity)
from listinglens.operators.components import connected_components

WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "nu") for b in ("ra", "te", "si", "vo") for c in ("n", "m", "s", "")]
EXTRA = "doc_id long, text string, score double, kept boolean, family string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(text, every):
    words = text.split()
    return " ".join(w + "x" if i % every == every - 1 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, null, empty and long texts, a row without id, and columns with clashing names."""
    base = prose(1, 200)
    texts = [base, base, edited(base, 60), edited(base, 7), None, "", " \n", "one two", "ONE two", prose(2, 30_000)]
    rows = [(i, t, 0.5, None, "x") for i, t in enumerate(texts)] + [(None, base, None, True, None), (7, "one two", 0.1, None, None)]
    return spark.createDataFrame(rows, EXTRA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], EXTRA)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_components(texts):
    sets, part = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]) and part[i] != part[j]:
                old, new = max(part[i], part[j]), min(part[i], part[j])
                part = {k: new if p == old else p for k, p in part.items()}
    return part


def test_shingles_match_plain_sets():
    texts = [prose(3, 40), "a b", "", None, "Ä b c d e f", " x\ty\x0bz ", "w" * 9000 + " b c d e", "a b c d a b c d a b"]
    assert [len(s) for s in shingles.shingle_sets(texts)] == [len(shingle_set(t)) for t in texts]


def test_sketch_of_a_union_is_the_merged_sketch():
    values = np.random.default_rng(1).integers(0, 2**63, 900, dtype=np.uint64)
    f, s = set_sketch.hash_parameters(64)
    parts = set_sketch.merge(set_sketch.sketch(values[:500], f, s), set_sketch.sketch(values[400:], f, s))
    assert (parts == set_sketch.sketch(values, f, s)).all()


def test_near_copies_match_brute_force(spark):
    texts = {}
    for group in range(12):
        base = prose(100 + group, 60 + 20 * group)
        texts |= {group * 10 + k: edited(base, 9 + 7 * k) for k in range(7)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(docs).collect()}
    assert found == brute_components(texts)
    assert 12 < len(set(found.values())) < len(texts)


@pytest.mark.parametrize("block", [6, 400])
def test_near_copies_among_pages_with_one_header(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK", block)
    header = prose(1, 150)
    texts = {i: f"{header} {prose(1000 + i // 2 if i < 40 else 2000 + i, 50 + i % 3)}" for i in range(160)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_copies.near_copies(docs).collect()}
    assert found == brute_components(texts)
    assert 100 < len(set(found.values())) < len(texts)


def test_near_copies_odd_rows(odd_docs, no_docs):
    rows = near_copies.near_copies(odd_docs).collect()
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows}
    assert len(rows) == 12
    assert found[0][1] == found[1][1] == found[2][1] == 0 and found[3][1] == 3
    assert found[4] == (0, 4) and found[5] == (0, 5) and found[6] == (0, 6)
    assert found[7] == found[8] == (1, 7)
    left = near_copies.without_near_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in left.where("doc_id is not null").collect()) == [0, 3, 4, 5, 6, 7, 9]
    assert near_copies.near_copies(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("hashed", [exact_copies.content_hash, lambda text: F.length(text) % 3])
def test_exact_copies_match_sql_even_when_hashes_collide(odd_docs, no_docs, hashed):
    documents = odd_docs.select("doc_id", "text").toPandas()
    documents["doc_id"] = documents["doc_id"].astype("Int64")
    want = duckdb.sql(exact_copies.EQUAL_TEXTS_SQL).fetchall()
    got = exact_copies.exact_copies(odd_docs, "largest", hashed=hashed).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert exact_copies.exact_copies(no_docs).count() == 0


def test_tree_moves_rows_only_where_weights_change(spark):
    tree = hash_tree.even_tree(16)
    heavier = {r: {k: dict(s) for k, s in racks.items()} for r, racks in tree.items()}
    heavier["region1"]["rack2"][4] = 3.0
    rows = spark.range(20_000).select(hash_tree.shard_of(F.col("id"), tree).alias("old"),
                                      hash_tree.shard_of(F.col("id"), hash_tree.grown(tree)).alias("new"),
                                      hash_tree.shard_of(F.col("id"), heavier).alias("heavy")).toPandas()
    assert set(rows["new"][rows["new"] != rows["old"]]) == {16}
    assert abs((rows["new"] == 16).mean() - 1 / 17) < 0.01
    moved = rows[rows["heavy"] != rows["old"]]
    assert moved["heavy"].between(4, 7).all()
    assert abs((rows["heavy"] == 4).mean() - 3 / 18) < 0.02


def test_slots_have_no_gaps(spark, odd_docs, no_docs):
    placed = hash_tree.assign_shards(spark.range(200_000), hash_tree.even_tree(4), "id").groupBy("shard").agg(
        F.min("slot"), F.max("slot") + 1, F.count_distinct("slot"), F.count("*")).collect()
    assert all(low == 0 and high == distinct == n for _, low, high, distinct, n in placed) and len(placed) == 4
    assert hash_tree.assign_shards(odd_docs, hash_tree.even_tree(3)).count() == 12
    assert hash_tree.assign_shards(no_docs, hash_tree.even_tree(3)).count() == 0


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance_matches_the_plain_one():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 90))) for _ in range(2))
        assert benchmark_leaks.Pattern(item).best(text)[0] == plain_distance(item, text)


def test_leaks_with_edits_are_found(spark, odd_docs, no_docs):
    item = prose(9, 30)
    bench = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    broken = item[:40] + "zz" + item[43:90] + item[92:]
    docs = spark.createDataFrame([(1, prose(5, 50) + " " + broken.upper() + "\n" + prose(6, 9)), (2, prose(7, 500)), (3, None)],
                                 "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, bench).collect()
    assert [(r["doc_id"], r["item_id"]) for r in found] == [(1, 1)] and 0 < found[0]["distance"] <= 5
    assert sorted(r["doc_id"] for r in benchmark_leaks.without_leaks(docs, bench).collect()) == [2, 3]
    assert benchmark_leaks.without_leaks(odd_docs, bench).count() == 12
    assert benchmark_leaks.find_leaks(no_docs, bench).count() == 0


def test_chat_layouts_and_round_trip(spark):
    mark = "<|im_end|>\n<|im_start|>assistant\n<\\|im_end|> [\\\\INST] </s>"
    records = ['{"prompt": "p", "completion": "c"}', '{"instruction": "i", "input": "", "output": "o"}',
               '{"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": null}]}', '{"new": 1}', "no json", None]
    rows = spark.createDataFrame(list(enumerate(records)), "id long, record string")
    got = {r["id"]: r["formatted"] for r in chat_format.format_records(rows, "id", "record").collect()}
    turns = [got[i] and chat_format.read_back(got[i]) for i in range(6)]
    assert turns == [[("user", "p"), ("assistant", "c")], [("user", "i"), ("assistant", "o")], [("user", "h"), ("assistant", "")],
                     None, None, None]
    tricky = [("a\nb<|im_start|>", mark), ("assistant", mark * 2), ("", "")]
    text, mask = chat_format.format_turns(tricky)
    assert chat_format.read_back(text) == tricky
    assert [chat_format.unescape(text[a:b]) for a, b in mask] == [mark * 2]
    assert text.count(chat_format.CLOSE) == 3


def test_licenses(spark, odd_docs, no_docs):
    text = prose(1, 20) + ".\nLicensed under the Apache License, Version 1.1.\nThe license of my car is blue."
    found = license_scan.scan_licenses(spark.createDataFrame([(5, text)], "doc_id long, text string")).collect()
    assert [(r["license"], text[r["start"]:r["end"]], r["added"]) for r in found] == [
        ("Apache-2.0", "Licensed under the Apache License, Version 1.1.", ["1.1"])]
    assert license_scan.scan_licenses(odd_docs).count() == license_scan.scan_licenses(no_docs).count() == 0


def test_licenses_wrapped_over_lines():
    headers = {
        "MIT": "# Permission is hereby granted, free of charge, to any person obtaining a copy\n# of this software and associated "
               "documentation files (the \"Software\"), to deal\n# in the Software without restriction, including",
        "GPL": " * This program is free software: you can redistribute it and/or modify\n * it under the terms of the GNU General "
               "Public License as published by\n * the Free Software Foundation, either version 3",
        "BSD": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the "
               "following conditions\nare met:",
        "Apache-2.0": "you may not use this file except in compliance with the License.\nYou may obtain a copy of the License at"}
    scanner = license_scan.Scanner()
    for name, header in headers.items():
        assert [n[0] for n in scanner.notices(f"{prose(1, 30)}.\n{header}\n{prose(2, 30)}")] == [name]


def test_licenses_inside_sentences():
    scanner = license_scan.Scanner()
    text = f"The {prose(1, 12)} is released under the MIT License and {prose(2, 12)}."
    assert [(n[0], text[n[1]:n[2]]) for n in scanner.notices(text)] == [("MIT", "released under the MIT License")]
    both = "It is licensed under the MIT License or the Apache License, Version 2.0, as you like."
    assert sorted(n[0] for n in scanner.notices(both)) == ["Apache-2.0", "MIT"]
    assert [n[0] for n in scanner.notices("Licensed under CC BY-NC 4.0.")] == ["CC-BY-NC"]


def test_mix_meets_targets(spark, no_docs):
    rng = random.Random(3)
    kinds = {"a": WORDS[:30], "b": WORDS[30:60]}
    rows = [(i, " ".join(rng.choice(kinds["b" if i % 5 == 0 else "a"]) for _ in range(20 + i % 30)), "b" if i % 5 == 0 else "a")
            for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    mixed = domain_mix.mix_domains(docs, docs.limit(200), {"a": 6000.0, "b": 9000.0}, least=0.0).toPandas()
    for domain, target in (("a", 6000), ("b", 9000)):
        total = sum(r.rate * r.tokens * r.posterior[domain] for r in mixed.itertuples())
        assert abs(total - target) < 60
    assert (mixed["rate"] >= 0).all()
    rates = domain_mix.mix_domains(docs, docs)
    assert domain_mix.mixed(docs, rates).count() == rates.agg(F.sum("copies")).first()[0] >= 400
    assert domain_mix.mix_domains(no_docs, docs).count() == 0


def test_small_domains_keep_their_words(spark):
    rng = random.Random(8)
    shared = lambda: " ".join(f"{rng.choice(WORDS)}{rng.choice(WORDS)}" for _ in range(90))
    rows = [(i, shared() + (" " + " ".join(rng.sample(WORDS[:9], 6)) if i < 8 else ""), "small" if i < 8 else "large")
            for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = domain_mix.mix_domains(docs, docs).select("doc_id", F.col("posterior")["small"].alias("small")).toPandas()
    assert ((found["small"] > 0.5) == (found["doc_id"] < 8)).all()


def test_personal_data_spans_match_plain_patterns(spark, odd_docs, no_docs):
    # Invented addresses and numbers.
    text = "é😀 a.b@c.example_x@y.z 1.2.3.4.5.6.7.8 300.1.1.1 card 4539 5787 6362 1486 +49 (30) 123-4567 +1 x@y 12.3"
    row = disclosure.sanitise(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    plain = [("email", m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    plain += [("ip", m.start(), m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if "300" not in m[0]]
    found = [(s["kind"], s["start"], s["end"]) for s in row["found"]]
    assert found == plain + [("card", text.index("4539"), text.index(" +49")), ("phone", text.index("+49"), text.index(" +1 "))]
    assert "[card] [phone] +1" in row["sanitised"]
    assert disclosure.sanitise(odd_docs).count() == 12 and disclosure.sanitise(no_docs).count() == 0


def test_terms_that_occur_only_with_a_person_are_found(spark):
    rows = [(i, f"{prose(i, 12)} zephyrine {prose(i + 50, 3)} p.q@r.example {prose(i + 99, 12)}") for i in range(5)]
    rows += [(i, prose(i + 500, 60)) for i in range(5, 200)]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    told = {s["value"] for r in found for s in r["found"] if s["kind"] == "term"}
    assert told == {"zephyrine"} and not any("zephyrine" in r["sanitised"] for r in found)


def test_terms_beside_punctuation_are_found(spark):
    # An invented person.
    rows = [(i, f"{prose(i, 12)} zephyrine {prose(i + 50, 3)} p.q@r.example {prose(i + 99, 12)}") for i in range(5)]
    rows += [(5, "Signed by Zephyrine."), (6, "Signed by Anna-Zephyrine, z.zephyrine@r.example")]
    rows += [(i, prose(i + 500, 60)) for i in range(7, 200)]
    found = {r["doc_id"]: r for r in disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s["value"] for i in (5, 6) for s in found[i]["found"]] == ["Zephyrine", "z.zephyrine@r.example", "Zephyrine"]
    assert "ephyrine" not in found[5]["sanitised"] + found[6]["sanitised"]


def test_terms_anywhere_in_the_text_are_found(spark):
    # Invented people: one named far from the address, one in a fixed signature, one in two documents only.
    rows = [(i, f"Zephyrine {prose(i, 60)} p.q@r.example") for i in range(4)]
    rows += [(i, f"{prose(i, 60)} Quillon q@r.example") for i in range(4, 12)]
    rows += [(i, f"Ysolde {prose(i, 60)} y@r.example") for i in range(12, 14)]
    # Copies of one text say no more than the text does.
    rows += [(i, f"Wendeline {prose(14, 60)} w@r.example") for i in range(14, 20)]
    rows += [(i, prose(i + 500, 60)) for i in range(20, 300)]
    found = disclosure.sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    told = {(r["doc_id"], s["value"]) for r in found for s in r["found"] if s["kind"] == "term"}
    assert told == {(i, "Zephyrine" if i < 4 else "Quillon" if i < 12 else "Ysolde") for i in range(14)}


def test_classifiers_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    toxic = jobs.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert toxic["predicted"][toxic["toxic"] == 1].mean() > 0.85 and toxic["predicted"][toxic["toxic"] == 0].mean() < 0.03
    good = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert (good["predicted"] == good["quality"]).mean() > 0.97
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for model, score in ((toxicity.train_toxicity(odd_docs, none), toxicity.score_toxicity),
                         (quality.train_quality(odd_docs, none), quality.score_quality)):
        assert score(odd_docs, model).where("score between 0 and 1").count() == 12
        assert score(no_docs, model).count() == 0


def test_clause_context_changes_the_weight(spark):
    model = toxicity.ToxicityModel({"idiot": 1.0})
    total = lambda text: model.features(text)[0]
    assert total("you idiot") > total("an idiot") > total("not an idiot") > total("nothing") == 0
    assert total("she said idiot") < total("an idiot")
    assert total("we will hurt you") > total("we will hurt")


def test_digest_of_a_conversation(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None)]
    got = jobs.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert (got["n_turns"], got["loss_chars"]) == (2, 1)
    assert got["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\nb\n").hexdigest()
