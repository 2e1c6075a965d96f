"""Spelling variants of words, by permuterm rotations.

Each word gets a terminator and all its rotations, so that any of its letters
can stand last.  Words that differ in one replaced letter then share all of a
rotation but the last letter, and a word with one letter less is that shared
part itself.  Sorting the rotations brings such words together.  A group has at
most one word per letter of the alphabet and the shorter word, however many
words there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .tables import stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD = "[a-zÀ-ÿ]+"
# Stands in no word.
END = "$"
MIN_LENGTH, MIN_COUNT, RATIO = 5, 3, 2


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``word`` of every run of Latin letters, with A to Z in lower case.

    Runs are taken from whole texts, however long.  Null and empty texts have
    none, and a word that stands several times in a text gives several rows.
    """
    lowered = F.translate(F.col(text_col).cast("string"), CAPITALS, SMALL)
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))


def spelling_variants(words: DataFrame, word_col: str = "word") -> DataFrame:
    """The usual form of every word.

    ``words`` has one row per occurrence.  Words of at least five letters that
    occur at least three times are compared; two are near if one inserted,
    deleted or replaced letter turns one into the other.

    Returns ``word``, its count ``n``, the number of near words ``n_near``, its
    ``form`` with the form's count ``form_n``, and its ``root``.  The form is the
    near word with the largest count (of equal counts, the first in code-point
    order) if that is at least twice the word's own, else null.  The root follows
    forms to the last; a word without a form is its own root.

    Null words and other columns are ignored.  An empty table gives an empty result.
    """
    counted = words.groupBy(F.col(word_col).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = stored(counted.where((F.char_length("word") >= MIN_LENGTH) & (F.col("n") >= MIN_COUNT)), "vocabulary")
    near = _nearest(_rotations(vocabulary)).groupBy("word").agg(
        F.sum("others").alias("n_near"), F.min("best").alias("best"))
    usual = -F.col("best.order") >= RATIO * F.col("n")
    forms = stored(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("best.word")).alias("form"), F.when(usual, -F.col("best.order")).alias("form_n")), "forms")
    roots = _last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _rotations(vocabulary: DataFrame) -> DataFrame:
    """Every word under each ``key`` that it shares with its near words.

    ``whole`` rows have the full rotation as key, the others all of it but the
    last letter.  Leaving out any letter of a run of equal ones gives the same
    shorter word, so only the first of them (``shortens``) counts for that.
    """
    size = F.char_length("word")
    piece = lambda start, length: F.substring(F.col("word"), start, length)

    def row(start: Column, whole: bool, shortens: Column) -> Column:
        return F.struct(F.concat(piece(start, size), F.lit(END), piece(F.lit(1), start - (1 if whole else 2))).alias("key"),
                        F.lit(whole).alias("whole"), shortens.alias("shortens"))

    full = F.transform(F.sequence(F.lit(1), size + 1), lambda at: row(at, True, F.lit(False)))
    skipping = F.transform(F.sequence(F.lit(2), size + 1), lambda at: row(
        at, False, (at == 2) | (piece(at - 1, F.lit(1)) != piece(at - 2, F.lit(1)))))
    return vocabulary.select("word", "n", F.inline(F.concat(full, skipping)))


def _nearest(rotations: DataFrame) -> DataFrame:
    """Per word and key with near words: how many ``others``, and the ``best`` of them.

    The best has the least ``order`` (its count, negated), then the least word.
    """
    entry = F.struct((-F.col("n")).alias("order"), F.col("word").alias("word"))
    group = Window.partitionBy("key")
    ranked = group.orderBy("whole", F.col("n").desc(), "word")
    replacing, whole = ~F.col("whole"), F.col("whole")
    seen = rotations.select(
        "word", "whole", "shortens",
        F.row_number().over(ranked).alias("place"),
        F.first(F.when(replacing, entry)).over(ranked).alias("first"),
        F.lead(F.when(replacing, entry)).over(ranked).alias("second"),
        F.sum(replacing.cast("long")).over(group).alias("n_replacing"),
        F.min(F.when(whole, entry)).over(group).alias("shorter"),
        F.sum(F.col("shortens").cast("long")).over(group).alias("n_longer"),
        F.min(F.when(F.col("shortens"), entry)).over(group).alias("longer"))
    shorter = F.when(F.col("shortens"), F.col("shorter"))
    others = F.when(whole, F.col("n_longer")).otherwise(F.col("n_replacing") - 1 + shorter.isNotNull().cast("long"))
    replaced = F.when(F.col("place") == 1, F.col("second")).otherwise(F.col("first"))
    best = F.when(whole, F.col("longer")).otherwise(F.least(replaced, shorter))
    return seen.select("word", others.alias("others"), best.alias("best")).where("others > 0")


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow ``root`` from word to word until it has no form of its own.

    Counts at least double with each form, so paths are short, and each pass
    doubles the distance covered.
    """
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(onward, "root", "left"), "roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return steps
