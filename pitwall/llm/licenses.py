"""License notices in documents: winnowed fingerprints find candidates, banded alignment measures them.

The templates are few, so their fingerprints form an inverted index that every
task holds.  A document's three-word shingles are looked up in it; hits of one
template that follow each other in both texts form a chain, and a chain with
enough of them is a candidate.  The template is then aligned with the words
around, inside a band of diagonals (place in the document minus place in the
template) along the chain, and reported with the share of its words that are
matched and with the span in the text.

Templates are short notices, the headers that licenses recommend for source
files, and whole license texts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import text_slices

SHINGLE = 3
#: Of each so many neighbouring shingles of a template, the one with the smallest hash is indexed.
WINNOW = 2
BAND = 6
#: The share of a template's fingerprints that a chain needs; a match with every fifth word changed still has two fifths.
LEAST_FINGERPRINTS = 0.1
LOOKBACK, DRIFT_COST = 50, 0.05
LEAST_COVERAGE = 0.8
#: The most bytes of templates that may be sent to every task.
MOST_TEMPLATE_BYTES = 16_000_000

#: Short notices as projects write them, by SPDX identifier.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-2.0-only": "This work is licensed under the GNU General Public License, version 2.",
    "LGPL-3.0-only": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}


def license_templates() -> dict[str, str]:
    """The short notices, and the headers and whole texts in ``license_texts``.

    A template's name is the license's SPDX identifier, followed by ``header`` or ``text`` for those.
    """
    files = sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name)
    return NOTICES | {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in files if f.name.endswith(".txt")}


_WORD = re.compile(r"[^\W_]+(?:[.\-'][^\W_]+)*")


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _hash(words: Sequence[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words))


#: Shingles that a template and a text have in common, as (place in the text, place in the template).
Chain = list[tuple[int, int]]


def chains(hits: Chain) -> list[Chain]:
    """Cut the common shingles into chains that run forward in the text and in the template.

    A shingle continues the best of the ``LOOKBACK`` before it; each word by which
    the diagonal moves costs ``DRIFT_COST`` shingles.
    """
    hits = sorted(hits)
    scores, before = [1.0] * len(hits), [-1] * len(hits)
    for n, (i, place) in enumerate(hits):
        for k in range(max(0, n - LOOKBACK), n):
            ahead, on = i - hits[k][0], place - hits[k][1]
            if ahead > 0 and on > 0 and (score := scores[k] + 1 - DRIFT_COST * abs(ahead - on)) > scores[n]:
                scores[n], before[n] = score, k
    found, used = [], set()
    for n in sorted(range(len(hits)), key=lambda n: (-scores[n], n)):
        chain = []
        while n >= 0 and n not in used:
            used.add(n)
            chain.append(hits[n])
            n = before[n]
        if chain:
            found.append(chain[::-1])
    return found


@dataclass
class Match:
    """A template found in a text: matched words, and the places of the first and last in the text's words."""

    template: str
    matched: int
    coverage: float
    first: int
    last: int


class TemplateIndex:
    """Inverted index of the templates' winnowed shingles."""

    def __init__(self, templates: Mapping[str, str]):
        self.templates = {name: words for name, text in templates.items() if (words := _words(text or ""))}
        self.index: dict[int, list[tuple[str, int]]] = defaultdict(list)
        self.starts: set[str] = set()
        self.needed: dict[str, int] = {}
        for name, words in self.templates.items():
            hashes = [(_hash(words[i : i + SHINGLE]), i) for i in range(max(1, len(words) - SHINGLE + 1))]
            places = {min(hashes[i : i + WINNOW])[1] for i in range(max(1, len(hashes) - WINNOW + 1))}
            self.needed[name] = max(1, int(LEAST_FINGERPRINTS * len(places)))
            for place in places:
                self.index[_hash(words[place : place + SHINGLE])].append((name, place))
                self.starts.add(words[place])

    def candidates(self, words: Sequence[str]) -> Iterator[tuple[str, Chain]]:
        """Each template with the chains of its shingles that are long enough for a match."""
        hits: dict[str, Chain] = defaultdict(list)
        for i, word in enumerate(words):
            if word in self.starts:
                for size in {SHINGLE, min(SHINGLE, len(words) - i)}:
                    for name, place in self.index.get(_hash(words[i : i + size]), ()):
                        hits[name].append((i, place))
        for name, found in hits.items():
            if len(found) >= self.needed[name]:
                yield from ((name, chain) for chain in chains(found) if len(chain) >= self.needed[name])

    def align(self, name: str, words: Sequence[str], chain: Chain) -> Match | None:
        """The longest common subsequence of a template and a text, within ``BAND`` of the chain's diagonals.

        The band is narrower for short templates, so that a notice right beside another
        stays out.  Between two shingles it covers the diagonals of both, so it
        follows words that were put in or left out.
        """
        template = self.templates[name]
        band = min(BAND, len(template) // 2)
        diagonals = [i - place for i, place in chain]
        # best[j]: (matched words, minus the span's length, first, last) of alignments ending before place j of the text.
        best: dict[int, tuple[int, int, int, int]] = {}
        none = end = (0, 0, -1, -1)
        reached = at = 0
        for i, word in enumerate(template):
            while at < len(chain) and chain[at][1] < i:
                at += 1
            near = diagonals[max(at - 1, 0) : at + 1]
            row: dict[int, tuple[int, int, int, int]] = {}
            last = none
            for j in range(max(0, i + min(near) - band), min(len(words), i + max(near) + band + 1)):
                # Places right of the band have what its last place has.
                found = max(best.get(j + 1, end if j + 1 > reached else none), last if row else best.get(j, none))
                if words[j] == word:
                    matched, _, first, _ = best.get(j, end if j > reached else none)
                    first = j if first < 0 else first
                    found = max(found, (matched + 1, first - j, first, j))
                row[j + 1] = last = found
            if row:
                best, end, reached = row, last, max(row)
        matched, _, first, last = end
        return Match(name, matched, matched / len(template), first, last) if matched else None

    def find(self, text: str) -> list[tuple[Match, int, int]]:
        """The notices in a text with their character spans.

        Of notices that overlap, the one with the most matched words stays, then
        the one with the larger coverage, then the first by name.
        """
        places = list(_WORD.finditer(text))
        words = [m[0].lower() for m in places]
        found = [self.align(name, words, chain) for name, chain in self.candidates(words)]
        good = sorted((m for m in found if m and m.coverage >= LEAST_COVERAGE), key=lambda m: (-m.matched, -m.coverage, m.template, m.first))
        kept: list[Match] = []
        taken: set[int] = set()
        for m in good:
            span = range(m.first, m.last + 1)
            if taken.isdisjoint(span):
                taken.update(span)
                kept.append(m)
        return [(m, places[m.first].start(), places[m.last].end()) for m in sorted(kept, key=lambda m: m.first)]


def scan(docs: DataFrame, templates: Mapping[str, str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice found: id_col, license, coverage, start, end (characters of the text), notice and kind.

    ``templates`` are those of :func:`license_templates` unless given.  ``license``
    is a template's name up to the first space and ``kind`` what follows it, or
    ``notice``.
    Null and empty texts and templates match nothing.  A notice that stands
    several times in a text, and repeated rows, give a row each; other columns
    are ignored; an empty table gives an empty result.
    """
    templates = license_templates() if templates is None else templates
    if sum(len(t or "") for t in templates.values()) > MOST_TEMPLATE_BYTES:
        raise ValueError("too many templates for one index; scan with a part of them at a time")
    index = docs.sparkSession.sparkContext.broadcast(dict(templates))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = TemplateIndex(index.value)
        names = ["id", "license", "coverage", "start", "end", "notice", "kind"]
        types = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for part, texts in text_slices(batches):
            rows = [(key, m.template.partition(" ")[0], m.coverage, a, b, text[a:b], m.template.partition(" ")[2] or "notice") for key, text in zip(part.column(0).to_pylist(), texts) for m, a, b in search.find(text)]
            yield pa.record_batch([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    result = rows.mapInArrow(found, "id long, license string, coverage double, start long, end long, notice string, kind string")
    return result.withColumnRenamed("id", id_col)
