"""License notices in documents by conditional compression.

The words around each place that speaks of licenses are compressed with
every template as the compressor's dictionary.  The templates are ranked by
the bytes they save there, and the wording confirms them in that order: a
passage that holds most of a template's words in their order, and all those
that name the license, is a notice, whatever lines or comment marks it is
spread over.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from .tables import python_ready

# Usual notices by SPDX-like name, as their licenses word them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("BSD", "Released under the BSD License."),
    ("Apache-2.0", "Released under the Apache License."),
    ("GPL", "Released under the GNU General Public License."),
    ("LGPL", "Released under the GNU Lesser General Public License."),
    ("AGPL", "Released under the GNU Affero General Public License."),
    ("MPL-2.0", "Released under the Mozilla Public License."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-ND", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND", "Licensed under CC BY-NC-ND 4.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"),
    ("LGPL", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation"),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-ND", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
                    "License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)

# Words that name a license.  A name with an addition, like BY-NC or GNU Lesser General, is one
# word, so that it never passes for the plain name.
NAMED = re.compile(r"mit|bsd|apache|gnu.+|mozilla|creative|cc|by.*|attribution.*")
_WORD = re.compile(
    r"GNU[^A-Za-z0-9]+(?:(?:Lesser|Library|Affero)[^A-Za-z0-9]+)?General\b"
    r"|(?:BY|Attribution)(?:[^A-Za-z0-9]+(?:NC|ND|SA|Non-?Commercial|Share-?Alike|No-?Deriv(?:ative)?s))+\b"
    r"|[A-Za-z0-9]+(?:\.[0-9]+)*", re.IGNORECASE)
_VERSION = re.compile(r"[0-9.]+")

# Beginnings of the words that lead to a notice; each notice holds one itself.  MIT and BSD count
# only in capitals, as they are ordinary words elsewhere.
ANCHORS = ("licens", "licenc", "permission", "redistribut", "gnu", "mozilla", "apache", "creative")
CAPITALS = ("MIT", "BSD")
LEAST_WORDING = 0.8
# What a word between two words of a template costs, against 1 for a word of the template.
GAP = 0.25


def _plain(word: str) -> str:
    """Lower-cased letters, digits and points, with NoDerivs written out."""
    return re.sub(r"[^a-z0-9.]+", "", word.lower()).replace("noderivs", "noderivatives")


def _key(word: str) -> str:
    """Version numbers may differ, so they are all the same word."""
    return "0" if _VERSION.fullmatch(word) else word


def _compressor(**options):
    import zstandard

    return zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False, **options)


class Template:
    """A license's wording, prepared for compression and alignment."""

    def __init__(self, name: str, text: str):
        import zstandard

        self.name = name
        self.words = [_plain(w) for w in _WORD.findall(text)]
        self.places: dict[str, list[int]] = {}
        for i, word in enumerate(self.words):
            self.places.setdefault(_key(word), []).insert(0, i)
        self.names = {w for w in self.words if NAMED.fullmatch(w)}
        # Words besides version numbers that a notice must have.
        self.least = LEAST_WORDING * len(self.words) - len(self.places.get("0", ()))
        wording = " ".join(map(_key, self.words)).encode()
        self.size = len(_compressor().compress(wording))
        self.compressor = _compressor(dict_data=zstandard.ZstdCompressionDict(wording, dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def saved(self, block: bytes, size: int) -> int:
        """Bytes that the template saves in a block, which takes ``size`` bytes without it."""
        return size - len(self.compressor.compress(block))

    def passages(self, words: list[str]) -> list[list[tuple[int, int]]]:
        """Pairs of places in the template and in ``words`` for each passage with this wording."""
        # The best chain that ends at each word of the template: its score as of text place 0, and its last link.
        chains: list[tuple] = [(float("-inf"),)] * len(self.words)
        found: list[tuple[float, int, int, tuple]] = []
        for at, key in enumerate(map(_key, words)):
            for i in self.places.get(key, ()):
                before = max(chains[:i], default=(float("-inf"),))
                score = before[0] - GAP * (at - 1)
                plain, names, start, link = before[1:] if score > 0 else (0, 0, at, ())
                score = max(score, 0) + 1
                plain, names = plain + (key != "0"), names + (key in self.names)
                chain = (score + GAP * at, plain, names, start, (i, at, link))
                chains[i] = max(chains[i], chain)
                if plain < self.least or names < len(self.names):
                    continue
                if found and start <= found[-1][2]:
                    if score <= found[-1][0]:
                        continue
                    found.pop()
                found.append((score, start, at, chain[4]))
        return [_links(last) for *_, last in found]


def _links(link: tuple) -> list[tuple[int, int]]:
    pairs = []
    while link:
        i, at, link = link
        pairs.append((i, at))
    return pairs[::-1]


class Scanner:
    """Every template, prepared once per task."""

    def __init__(self):
        self.plain = _compressor()
        self.by_length: dict[int, list[Template]] = {}
        for template in (Template(name, text) for name, text in TEMPLATES):
            self.by_length.setdefault(len(template.words), []).append(template)

    def ranked(self, words: list[str], at: int) -> list[tuple[int, Template, int, int]]:
        """Bytes saved around a word by each template, most first, with the block's first and last place."""
        found = []
        for length, templates in self.by_length.items():
            begin, stop = max(0, at - 2 * length), at + 2 * length
            block = " ".join(map(_key, words[begin:stop])).encode()
            size = len(self.plain.compress(block))
            found += [(t.saved(block, size), t, begin, stop) for t in templates]
        return sorted(found, key=lambda f: -f[0])

    def notices(self, text: str) -> list[tuple[str, int, int, float, list[str], list[str]]]:
        """License, start, end, saving, missing words and added words of every notice."""
        small = text.lower()
        if not any(a in small for a in ANCHORS) and not any(c in text for c in CAPITALS):
            return []
        spans = [m.span() for m in _WORD.finditer(text)]
        words = [_plain(text[a:b]) for a, b in spans]
        anchors = [at for at, word in enumerate(words) if word.startswith(ANCHORS) or text[slice(*spans[at])] in CAPITALS]
        found: dict[tuple[str, int, int], tuple] = {}
        for anchor in anchors:
            for saved, template, begin, stop in self.ranked(words, anchor):
                for pairs in template.passages(words[begin:stop]):
                    pairs = [(i, begin + at) for i, at in pairs]
                    first, last = pairs[0][1], pairs[-1][1]
                    key = template.name, first, last
                    if first <= anchor <= last and (key not in found or found[key][0] < saved):
                        found[key] = saved, template, pairs
        return [self._notice(text, spans, words, *f) for f in _told_apart(found.values())]

    @staticmethod
    def _notice(text: str, spans: list[tuple[int, int]], words: list[str], saved: int, template: Template,
                pairs: list[tuple[int, int]]) -> tuple:
        first, last = pairs[0][1], pairs[-1][1]
        start, end = spans[first][0], spans[last][1]
        end += text[end:end + 1] == "."
        same = [(i, at) for i, at in pairs if template.words[i] == words[at]]
        kept, held = {i for i, _ in same}, {at for _, at in same}
        return (template.name, start, end, saved / template.size, [w for i, w in enumerate(template.words) if i not in kept],
                [words[at] for at in range(first, last + 1) if at not in held])


def _told_apart(found: Iterable[tuple[int, Template, list[tuple[int, int]]]]) -> list[tuple]:
    """Passages in order of place: of those that share words, the template that saves most bytes wins.

    Licenses named one after the other may share their opening words, so
    another license stays if it has words of its own.
    """
    kept: list[tuple] = []
    by_word: dict[int, list[tuple[set[int], str]]] = {}
    for one in sorted(found, key=lambda f: (-f[0], -len(f[2]))):
        held, name = {at for _, at in one[2]}, one[1].name
        if not any(held <= other or name == same for at in held for other, same in by_word.get(at, ())):
            kept.append(one)
            for at in held:
                by_word.setdefault(at, []).append((held, name))
    return sorted(kept, key=lambda f: (f[2][0][1], f[2][-1][1]))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every license notice in every whole text.

    Returns ``doc_id``, ``license``, ``start`` and ``end`` (code points),
    ``saving`` (bytes that the template saves around the notice, as a share
    of its own compressed size) and the ``missing`` and ``added``
    words against the template.  Texts of any length are read whole.

    Null and empty texts hold no notice.  Repeated notices and repeated rows
    are reported each; rows without an id have a null one.  An empty table
    gives an empty result; other columns are ignored.
    """
    python_ready(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner()
        for batch in batches:
            yield pd.DataFrame([(key, *notice) for key, text in zip(batch["doc_id"], batch["text"]) if text
                                for notice in scanner.notices(text)],
                               columns=["doc_id", "license", "start", "end", "saving", "missing", "added"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInPandas(
        run, "doc_id long, license string, start long, end long, saving double, missing array<string>, added array<string>")
