"""Personal data and the terms that give it away.

Uses DataFrame functions only.  Patterns find e-mail addresses, IP
addresses, payment cards and phone numbers.  Removing those isn't enough
when other words identify the same person, so the corpus tells how much a
term reveals about an entity: the pointwise mutual information of both,
as a share of the entity's own information content.  A share of 1 means
that the term occurs only together with the entity.  Terms above one
threshold are generalised to a placeholder, above a higher one removed.

Few documents are weak evidence: in a single one, every rare word occurs only
with the entity.  Scores are therefore lowered by the number of documents that
support them, and documents that copy each other count as one there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from .tables import stored

GENERALISE, REMOVE = 0.8, 0.95
# A score that n documents support is lowered by this share / n^2: one document never
# reaches GENERALISE, two can, and three can reach REMOVE.
DOUBT = 0.25
# Documents are copies if more than half of their sketches agree.  Among many copies each sketch
# differs somewhere, so there the share of agreeing pairs counts, by the last bit of each sketch.
SKETCHES, SHINGLE = 8, 2
MANY, AGREEING = 4, 0.75

# Possessive loops and the look-behinds keep matching linear; they don't change what matches.
_MAIL = r"[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_MAIL})|\G){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# Digits of IP addresses, cards and phone numbers belong to their entity; they aren't terms that reveal it.
NUMBERS = (r"\+[0-9](?:[ ().-]*+[0-9]){7,}+|(?<![\p{L}\p{N}])[0-9](?:[ -]?[0-9]){15,18}+(?![\p{L}\p{N}])"
           r"|(?<![\p{L}\p{N}.])[0-9]++(?:\.[0-9]++){3}(?![\p{L}\p{N}])")
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone", "term")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def spans(text: Column, pattern: Column | str, kind: str) -> Column:
    """Leftmost non-overlapping matches as (kind, start, end, value), in code points.

    The parts between matches give the places: a match starts where the
    parts and matches before it end.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    steps = F.arrays_zip(F.slice(F.transform(F.split(text, pattern, -1), F.length), F.lit(1), F.size(matches)).alias("gap"),
                         matches.alias("value"))
    item = "struct<kind:string,start:int,end:int,value:string>"
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{item}>").alias("found"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["value"])
        one = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(one)).alias("found"))

    return F.aggregate(steps, first, add, lambda state: state["found"])


def _where(mark: Column, found: Column) -> Column:
    """``found`` only for texts that hold the mark of its pattern."""
    return F.when(mark, found).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>"))


def base_spans(text: Column) -> Column:
    """E-mail, IP, card and phone spans of a text, by kind and then place."""
    long_number = text.rlike("[0-9](?:[ -]?[0-9]){15}")
    return F.concat(
        _where(F.contains(text, F.lit("@")), spans(text, EMAIL, "email")),
        _where(text.rlike(r"[0-9]\.[0-9]"),
               F.filter(spans(text, IP, "ip"), lambda s: s["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))),
        _where(long_number, F.filter(spans(text, CARD, "card"), lambda s: _is_card(s["value"]))),
        _where(F.contains(text, F.lit("+")),
               F.filter(spans(text, PHONE, "phone"), lambda s: F.length(_digits(s["value"])).between(8, 15))))


def _words(text: Column) -> Column:
    """Runs of letters and digits outside addresses and long numbers, lower-cased."""
    open_text = F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, EMAIL, " ")).otherwise(text)
    open_text = F.when(open_text.rlike(NUMBERS), F.regexp_replace(open_text, NUMBERS, " ")).otherwise(open_text)
    return F.split(F.lower(open_text), r"[^\p{L}\p{N}]+")


def _terms(words: Column) -> Column:
    """Distinct words, short ones and those with digits too: names and numbers of people can be either."""
    return F.filter(F.array_distinct(words), lambda w: w != "")


def _entity_documents(found: DataFrame) -> DataFrame:
    """Entities, terms and sketches of every document that names an entity."""
    entities = F.array_distinct(F.transform("found", lambda s: F.xxhash64(s["kind"], F.lower(s["value"]))))
    naming = stored(found.where(F.size("found") > 0).select(entities.alias("entities"), _words(F.col("text")).alias("words")),
                    "entity-documents")
    shingles = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE + 1, F.lit(1))),
                           lambda i: F.xxhash64(F.slice("words", i, SHINGLE)))
    hashed = naming.select("entities", _terms(F.col("words")).alias("terms"), shingles.alias("shingles"))
    least = [F.array_min(F.transform("shingles", lambda s, k=k: F.hash(s, F.lit(k)))).alias(f"h{k}") for k in range(SKETCHES)]
    return stored(hashed.select("entities", "terms", *least), "entity-sketches")


def disclosing_terms(found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Terms that reveal an entity, and the documents that hold them.

    ``found`` has ``doc_id``, ``text`` and ``found`` (base spans).  Returns
    ``term`` with its greatest ``disclosure`` (0 to 1), and ``doc_id`` with
    ``term``.
    """
    naming = _entity_documents(found)
    sketches = [f"h{k}" for k in range(SKETCHES)]
    named = naming.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("n_entity"))
    n = F.count("*")
    differing = sum((F.min(h) < F.max(h)).cast("int") for h in sketches)
    odd = [F.sum(F.col(h).bitwiseAND(1)).cast("double") for h in sketches]
    agreeing = sum(o * (o - 1) + (n - o) * (n - o - 1) for o in odd) / SKETCHES
    unlike = (differing >= SKETCHES // 2) & ((n < MANY) | (agreeing <= AGREEING * n * (n - 1)))
    # A pair in one document can't reach the threshold.
    pairs = stored(naming.select("terms", *sketches, F.explode("entities").alias("entity"))
                   .select("entity", *sketches, F.explode("terms").alias("term")).groupBy("entity", "term")
                   .agg(n.alias("n_both"), unlike.alias("unlike")).where("n_both > 1 and unlike").drop("unlike")
                   .join(named, "entity"), "entity-terms")
    total = float(max(1, found.count()))
    # Documents by word, counted for every word: joining first would give a row for each use of a common word.
    words = found.select("doc_id", F.explode(_terms(_words(F.col("text")))).alias("term"))
    frequency = words.groupBy(F.xxhash64("term").alias("word")).agg(F.count("*").alias("n_term"))
    shared = F.log2(F.col("n_both") * total / (F.col("n_entity") * F.col("n_term")))
    own = -F.log2(F.col("n_entity") / total)
    support = 1 - DOUBT / (F.col("n_both") * F.col("n_both"))
    terms = stored(pairs.join(frequency, F.xxhash64("term") == F.col("word")).where(own > 0).groupBy("term")
                   .agg(F.max(shared / own * support).alias("disclosure")).where(F.col("disclosure") >= GENERALISE), "disclosing-terms")
    return terms, words.join(terms, "term")


def sanitise(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data and the text without them.

    Returns one row per input row: ``doc_id``, ``found`` (array of kind,
    start, end and value: base kinds first, then disclosing terms) and
    ``sanitised``, where entities and generalised terms are placeholders and
    the most telling terms are gone.

    A null text counts as empty and has no span.  Rows that repeat an id
    are each returned; rows without an id get their base spans only.  An
    empty table gives an empty result; other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    found = source.withColumn("found", base_spans(F.col("text")))
    _, holders = disclosing_terms(found)
    told = stored(holders.where("doc_id is not null").groupBy("doc_id").agg(
        F.collect_set("term").alias("terms"),
        F.collect_set(F.when(F.col("disclosure") >= REMOVE, F.col("term"))).alias("removed")), "documents-with-terms")
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    # Parts of an address belong to its own span.
    terms = _where(F.col("terms").isNotNull(), F.filter(
        spans(F.col("text"), F.coalesce(pattern, F.lit("$^")), "term"),
        lambda t: ~F.exists("found", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"]))))
    every = found.join(told, "doc_id", "left").withColumn("found", F.concat("found", terms))
    return every.select("doc_id", "found", _replaced(F.col("text"), F.col("found"), F.col("removed")).alias("sanitised"))


def _replaced(text: Column, found: Column, removed: Column) -> Column:
    """The text with every span replaced; where spans overlap, the first one counts."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"], s["value"])))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    gone = lambda s: (s["kind"] == "term") & F.coalesce(F.array_contains(removed, F.lower(s["value"])), F.lit(False))

    def add(state: Column, s: Column) -> Column:
        mark = F.when(gone(s), "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        parts = F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, s["start"] - state["at"]), mark))
        return F.when(s["start"] < state["at"], F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["parts"].alias("parts"))) \
            .otherwise(F.struct(s["end"].alias("at"), parts.alias("parts")))

    return F.aggregate(ordered, start, add, lambda state: F.concat(
        F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text))))


def span_list(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by kind and then start."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
