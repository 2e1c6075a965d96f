"""Mixing documents to target domain weights by soft membership.

Uses DataFrame functions only.  A naive Bayes classifier, fitted on a
labelled table, gives each document a posterior for every domain.  Document
rates are then fitted by projected-gradient least squares, so that the
expected tokens of every domain, summed over rate x tokens x posterior,
meet their targets.  The state between rounds is one number per domain; a
document's rate follows from its own posterior and that history.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from .tables import stored

# Words kept for each domain, and how much likelier than elsewhere they are there at least.
LEXICON = 2_000
LEAST_RATIO = 2.0
LEAST_DOCUMENTS = 2
# Texts count as this many independent words, so that posteriors stay soft.
EFFECTIVE_WORDS = 2.0
ROUNDS = 30
TOLERANCE = 1e-3


def _words(text: Column) -> Column:
    return F.array_distinct(F.split(F.lower(text), r"[\s\p{Punct}]+"))


def train_domains(labelled: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Word weights and priors of each domain from ``text`` and ``domain``.

    The ``LEXICON`` most telling words of every domain are kept, so that small
    domains have theirs too, with the log share of each domain's documents
    that hold them.
    """
    sizes = {r["domain"]: r["count"] for r in labelled.where("domain is not null").groupBy("domain").count().collect()}
    domains = sorted(sizes)
    if not domains:
        raise ValueError("the labelled table names no domain")
    held = labelled.where("domain is not null").select("domain", F.explode(_words(F.coalesce("text", F.lit("")))).alias("word")) \
        .where("word <> ''")
    counts = held.groupBy("word").agg(F.count("*").alias("docs"), *(
        F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)))
    counts = stored(counts.where(F.col("docs") >= LEAST_DOCUMENTS), "domain-word-counts")
    total = sum(sizes.values())
    # Where few documents are labelled, a word's share leans on its share over all domains.
    overall = F.col("docs") / total
    share = lambda n, size: (n + overall) / (size + 1.0)
    telling = []
    for i, d in enumerate(domains):
        n = F.col(f"n{i}")
        ratio = share(n, sizes[d]) / share(F.col("docs") - n, total - sizes[d])
        telling.append(counts.where(ratio >= LEAST_RATIO).orderBy(F.desc(n * F.log(ratio)), "word").limit(LEXICON))
    weights = [F.log(share(F.col(f"n{i}"), sizes[d])).alias(f"w{i}") for i, d in enumerate(domains)]
    lexicon = reduce(DataFrame.unionAll, telling).dropDuplicates(["word"]).select("word", *weights)
    return stored(lexicon, "domain-words"), {d: sizes[d] / total for d in domains}


def posteriors(docs: DataFrame, lexicon: DataFrame, priors: dict[str, float], key: str) -> DataFrame:
    """``key``, ``tokens`` and one posterior column ``p0``, ``p1``, ... per domain, in order of name."""
    domains = sorted(priors)
    text = F.coalesce(F.col("text"), F.lit(""))
    # One word more than white-space runs; an empty text has no token.
    tokens = F.when(F.trim(text) == "", 0).otherwise(F.size(F.split(F.trim(text), r"\s+"))).cast("long")
    # The lexicon has at most LEXICON rows per domain, so each task can hold it.
    found = docs.select(key, F.explode(_words(text)).alias("word")).join(F.broadcast(lexicon), "word").groupBy(key).agg(
        *(F.avg(f"w{i}").alias(f"m{i}") for i in range(len(domains))))
    both = docs.select(key, tokens.alias("tokens")).join(found, key, "left")
    scores = [F.coalesce(F.col(f"m{i}"), F.lit(0.0)) * EFFECTIVE_WORDS + F.log(F.lit(priors[d])) for i, d in enumerate(domains)]
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    raised = [F.exp(s - top) for s in scores]
    total = sum(raised[1:], raised[0])
    return both.select(key, "tokens", *((r / total).alias(f"p{i}") for i, r in enumerate(raised)))


def _rate(history: list[list[float]], domains: int, least: float) -> Column:
    """A document's rate after the given rounds."""
    if not history:
        return F.greatest(F.lit(1.0), F.lit(least))
    rounds = F.array(*(F.array(*map(F.lit, h)) for h in history))
    return F.aggregate(rounds, F.greatest(F.lit(1.0), F.lit(least)), lambda rate, h: F.greatest(
        F.lit(least), rate + sum((F.col(f"p{i}") * h[i] for i in range(1, domains)), F.col("p0") * h[0])))


def fit_rates(members: DataFrame, targets: list[float], least: float = 0.0) -> DataFrame:
    """``members`` with a column ``rate`` of at least ``least``.

    ``targets`` are token totals by domain.  Rates minimise the squared gaps
    between expected and target totals, each over the domain's own total.
    In the metric of document lengths the curvature of this sum is at most
    1, so full gradient steps converge.  They end when every domain is within 0.1 % of
    its own target, however small, or with a warning.
    """
    k = len(targets)
    totals = lambda rate: [F.coalesce(F.sum(rate * F.col("tokens") * F.col(f"p{i}")), F.lit(0.0)) for i in range(k)]
    natural = list(members.agg(*totals(F.lit(1.0))).first())
    history: list[list[float]] = []
    for _ in range(ROUNDS):
        now = list(members.agg(*totals(_rate(history, k, least))).first()) if history else \
            [n * max(1.0, least) for n in natural]
        gaps = [t - n for t, n in zip(targets, now)]
        # A domain without any tokens can't be raised.
        missed = [abs(g) > TOLERANCE * max(1.0, t) for g, t, n in zip(gaps, targets, natural) if n]
        if not any(missed):
            break
        history.append([g / n if n else 0.0 for g, n in zip(gaps, natural)])
    else:
        warnings.warn(f"{sum(missed)} domains miss their targets after {ROUNDS} rounds")
    return members.withColumn("rate", _rate(history, k, least))


def even_targets(natural: list[float], power: float = 0.7) -> list[float]:
    """Totals with shares proportional to share ** power, none below the natural total."""
    raised = [n**power if n > 0 else 0.0 for n in natural]
    scale = max((n / r for n, r in zip(natural, raised) if r), default=0.0)
    return [r * scale for r in raised]


def mix_domains(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None, least: float = 1.0,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rate and number of copies of every document for a mix by domain.

    ``labelled`` has ``text`` and ``domain``.  ``targets`` gives token
    totals by domain; without them, small domains are raised towards the
    large ones (``even_targets``).  With ``least`` 1 every document stays at
    least once; with 0 documents of too large domains may go.

    Returns ``doc_id``, ``tokens``, ``posterior`` (map by domain), ``rate``
    and ``copies``: the rate rounded up or down by a hash of the id, so that
    expected copies equal the rate.  Null and empty texts have no tokens and
    the posterior of the priors.  Rows that repeat an id are one document
    with all their tokens; rows without an id are left out.  An empty table
    gives an empty result.
    """
    lexicon, priors = train_domains(labelled)
    domains = sorted(priors)
    source = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    columns = [f"p{i}" for i in range(len(domains))]
    members = stored(posteriors(source, lexicon, priors, "doc_id").groupBy("doc_id").agg(
        F.sum("tokens").alias("tokens"), *(F.first(c).alias(c) for c in columns)), "domain-members")
    natural = list(members.agg(*(F.coalesce(F.sum(F.col("tokens") * F.col(c)), F.lit(0.0)) for c in columns)).first())
    wanted = [targets.get(d, 0.0) for d in domains] if targets is not None else even_targets(natural)
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit("copies"), "doc_id"), 11) + F.lit(0.5)) / F.lit(2.0**53)
    posterior = F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*columns))
    return fit_rates(members, wanted, least).select(
        "doc_id", "tokens", posterior.alias("posterior"), "rate", F.floor(F.col("rate") + unit).cast("int").alias("copies"))


def mixed(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents repeated by their ``copies``, with all their columns.  Rows without an id stay once."""
    counts = rates.select(F.col("doc_id").alias("_mixed"), "copies").withColumnRenamed("copies", "_copies")
    times = F.when(F.col(id_col).isNull(), 1).otherwise(F.coalesce("_copies", F.lit(0)))
    return docs.join(counts, docs[id_col] == counts["_mixed"], "left").withColumn("_times", times).where("_times > 0") \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(*(docs[c] for c in docs.columns))
