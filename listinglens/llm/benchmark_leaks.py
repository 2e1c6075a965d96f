"""Benchmark passages inside documents, found despite small edits.

Each test item of n characters may differ in up to ``ERROR_SHARE`` x n
edits.  It is cut into one piece more than that budget, so at least one
piece must occur unchanged in any passage within the budget (pigeonhole).
An Aho-Corasick automaton finds the pieces in one pass over a text; the
text around a hit is then compared with the whole item by Myers'
bit-parallel edit distance.  Short items have no budget.

Test items go to the tasks in blocks of bounded size, each with a pass
over the documents, so a long benchmark never has to fit in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .tables import python_ready

ERROR_SHARE = 0.08
LEAST_CHARS = 30
BLOCK_CHARS = 4_000_000


def normalised(text: str | None) -> str:
    """Lower case with runs of white space as one blank."""
    return " ".join((text or "").lower().split())


def pieces(item: str, errors: int) -> list[tuple[int, str]]:
    """``errors`` + 1 pieces of near-equal length that cover the item, with their offsets."""
    cuts = [len(item) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


class Pattern:
    """A test item prepared for bit-parallel search."""

    def __init__(self, item: str):
        self.length = len(item)
        self.masks: dict[str, int] = {}
        for i, char in enumerate(item):
            self.masks[char] = self.masks.get(char, 0) | 1 << i

    def best(self, text: str) -> tuple[int, int]:
        """Least edit distance between the item and any part of the text, and where that part ends."""
        full, last = (1 << self.length) - 1, 1 << self.length - 1
        up, down, distance = full, 0, self.length
        least, end = distance, 0
        masks = self.masks
        for i, char in enumerate(text, 1):
            equal = masks.get(char, 0)
            diagonal = (((equal & up) + up) ^ up) | equal | down
            rise, fall = down | ~(diagonal | up) & full, up & diagonal
            if rise & last:
                distance += 1
            elif fall & last:
                distance -= 1
            rise, fall = rise << 1 & full, fall << 1 & full
            up, down = fall | ~(diagonal | rise) & full, rise & diagonal
            if distance < least:
                least, end = distance, i
        return least, end


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every test item found in a document, with its edit distance.

    ``benchmark`` has ``item_id`` and ``text``.  Returns ``doc_id``,
    ``item_id``, ``distance`` and ``item_chars``, one row for each document
    and item.  White space and case don't count as edits.

    Null and empty documents hold no item, and null or blank items are in no
    document.  Items under 30 characters count only without any edit, between
    word boundaries.  Repeated items are reported under each of their ids.  Rows without a
    doc_id are reported with a null one.  Empty tables give an empty result.
    """
    python_ready(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    schema = "doc_id long, item_id long, distance int, item_chars int"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark):
        found = found.unionByName(source.mapInPandas(_searcher(block), schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    python_ready(docs.sparkSession)
    clean = docs
    for block in _blocks(benchmark):
        search = _Search(block)
        holds = F.pandas_udf(lambda texts: texts.map(lambda t: bool(search(t))), "boolean")
        clean = clean.where(~holds(F.col(text_col).cast("string")))
    return clean


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Items in blocks of at most ``BLOCK_CHARS`` characters (or one item)."""
    block, size = [], 0
    for item_id, text in benchmark.where(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        item = normalised(text)
        if not item:
            continue
        if block and size + len(item) > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item_id, item))
        size += len(item)
    if block:
        yield block


class _Search:
    """Finds the items of a block in texts; builds its automaton in the task that first needs it."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.automaton = None

    def __getstate__(self):
        return {"items": self.items, "automaton": None}

    def _build(self) -> None:
        import ahocorasick

        places: dict[str, list[tuple[int, int, int]]] = {}
        self.patterns = [Pattern(item) for _, item in self.items]
        self.budgets = [int(len(item) * ERROR_SHARE) if len(item) >= LEAST_CHARS else 0 for _, item in self.items]
        for i, (_, item) in enumerate(self.items):
            for offset, piece in pieces(item, self.budgets[i]):
                places.setdefault(piece, []).append((i, offset, len(piece)))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, where)
        self.automaton.make_automaton()

    def __call__(self, text: str | None) -> dict[int, int]:
        """Edit distance of every item found, by its place in the block."""
        if self.automaton is None:
            self._build()
        text = normalised(text)
        found: dict[int, int] = {}
        seen: set[tuple[int, int]] = set()
        for end, places in self.automaton.iter(text):
            for i, offset, size in places:
                start = end + 1 - size - offset
                if self.patterns[i].length < LEAST_CHARS:
                    if not text[max(0, start - 1):start].isalnum() and not text[end + 1:end + 2].isalnum():
                        found[i] = 0
                    continue
                budget = self.budgets[i]
                # Hits within half a budget of each other lie in one window.
                step = max(1, budget // 2)
                if (i, start // step) in seen or found.get(i) == 0:
                    continue
                seen.add((i, start // step))
                window = text[max(0, start - budget - step):start + self.patterns[i].length + budget + step]
                distance, _ = self.patterns[i].best(window)
                if distance <= budget:
                    found[i] = min(distance, found.get(i, distance))
        return found


def _searcher(block: list[tuple[int, str]]):
    search = _Search(block)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(doc_id, search.items[i][0], distance, len(search.items[i][1]))
                    for doc_id, text in zip(batch["doc_id"], batch["text"]) for i, distance in search(text).items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "distance", "item_chars"])

    return run
