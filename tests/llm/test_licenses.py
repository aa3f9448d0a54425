"""Whole license texts and file headers in made-up documents, against an alignment without a band."""

from __future__ import annotations

import random

import pytest

from pitwall.llm import licenses


def common(a, b):
    """The length of the longest common subsequence."""
    best = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(best[j + 1], row[j], best[j] + (x == y)))
        best = row
    return best[-1]


def edited(words, rng, share):
    """A copy with ``share`` of the words left out, changed or followed by a new one."""
    for word in words:
        kind = rng.randrange(3) if rng.random() < share else None
        yield from {None: [word], 0: [], 1: ["changed"], 2: [word, "new"]}[kind]


@pytest.fixture(scope="module")
def index():
    return licenses.TemplateIndex(licenses.license_templates())


@pytest.mark.parametrize("name", ["MIT text", "BSD-2-Clause text", "Apache-2.0 header", "GPL-3.0-or-later header", "LGPL-3.0-only text"])
def test_edited_copies_have_the_coverage_of_a_full_alignment(index, vocabulary, name):
    rng = random.Random(name)
    template = index.templates[name]
    for share in (0, 0.05, 0.15):
        copy = list(edited(template, rng, share))
        # A long insertion, such as a page break with its headings.
        copy[len(copy) // 2 : len(copy) // 2] = rng.choices(vocabulary, k=15)
        before, after = rng.choices(vocabulary, k=50), rng.choices(vocabulary, k=50)
        found = index.find(" ".join([*before, *copy, *after]))
        assert [m.template for m, _, _ in found] == [name]
        assert found[0][0].matched == common(template, copy)
        assert 50 <= found[0][0].first <= 53 and abs(found[0][0].last - 49 - len(copy)) <= 3


def test_every_template_is_found_as_itself(index):
    for name, text in licenses.license_templates().items():
        assert [(m.template, m.coverage) for m, _, _ in index.find(f"{text} \n {text}")] == [(name, 1.0)] * 2, name


def test_rows_tell_the_license_and_the_kind_of_text(spark):
    texts = licenses.license_templates()
    rows = [(1, "x " + texts["MIT text"]), (2, "# " + texts["Apache-2.0 header"].replace("\n", "\n# ")), (3, texts["GPL-2.0-only text"]), (4, "Released under the MIT License."), (5, "software is provided as is")]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, r.kind) for r in found} == {(1, "MIT", "text"), (2, "Apache-2.0", "header"), (3, "GPL-2.0-only", "text"), (4, "MIT", "notice")}
