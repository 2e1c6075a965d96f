"""Spelling variants against a comparison of all words.  All words are made up for the tests."""

import random

from listinglens.llm.spelling import spelling_variants, text_words


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def usual_forms(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = sorted((-counts[o], o) for o in counts if one_apart(word, o))
        form[word] = near[word][0][1] if near[word] and -near[word][0][0] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def test_forms_equal_a_comparison_of_all_words(spark):
    rng = random.Random(5)
    # Few letters, so that words have many neighbours, repeated letters and ties.
    counts = {"".join(rng.choice("abé") for _ in range(rng.randint(4, 7))): rng.choice([1, 3, 4, 7, 7, 20, 50]) for _ in range(250)}
    counts |= {"kettle": 100, "kettles": 40, "ketles": 12, "ketlesx": 3}
    rows = [(w, 1.0, "x") for w, n in counts.items() for _ in range(n)] + [(None, None, None)] * 5
    got = spelling_variants(spark.createDataFrame(rows, "word string, n double, form string")).collect()
    assert {tuple(r) for r in got} == usual_forms(counts)
    assert {r.word: r.root for r in got}["ketlesx"] == "kettle"


def test_words_of_texts(spark):
    long = "tree " * 50_000
    docs = spark.createDataFrame([(1, "Ça va, SEÑOR? d'Or-noir×2"), (2, None), (3, ""), (4, long), (4, "again")], "doc_id long, text string")
    words = text_words(docs.selectExpr("doc_id", "text", "'x' AS word"))
    assert [r.word for r in words.where("doc_id = 1").collect()] == ["Ça", "va", "seÑor", "d", "or", "noir×"]
    assert words.where("doc_id in (2, 3)").count() == 0
    assert words.where("doc_id = 4").count() == 50_001


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
