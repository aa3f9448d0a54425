"""The operators that group, order, judge and search documents, each against a plain version or planted rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import decontamination, licenses, pseudonyms, quality, sharding, simhash, toxicity
from pitwall.llm.components import connected_components


def groups_of(values, near):
    """The smallest member of each value's connected group."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if near(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("paired", [1000, 1])
def test_links_connect_all_values_within_two_bits(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_UP_TO", paired)
    rng = random.Random(paired)
    values = {rng.getrandbits(64) for _ in range(20)} | {0, (1 << 64) - 1}
    for v in list(values):
        for bits in (1, 2, 2, 3):
            for b in rng.sample(range(64), bits):
                v ^= 1 << b
            values.add(v)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = connected_components(simhash.links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")))
    roots = {r.node: r.root for r in found.collect()}
    expected = groups_of(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {v: roots.get(v, v) for v in signed} == expected


def test_near_duplicates_keep_one_row_of_each_group(docs, no_docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    groups = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert {groups[i] for i in (40, 41, 42)} == {("0" * 16, 40)}
    assert groups[0][1] == 0 and len(groups[0][0]) == 16
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [*((False, i) for i in range(41)), (False, 43), (True, 0)]
    assert simhash.near_duplicates(no_docs).count() == 0 and simhash.keep_one_of_each(no_docs).count() == 0


def test_shards_are_even_runs_of_the_curve(spark, docs, no_docs):
    cells = spark.range(512).select(*[F.shiftright("id", 3 * i).bitwiseAND(7).cast("int").alias(c) for i, c in enumerate("xyz")])
    path = [(r.x, r.y, r.z) for r in cells.withColumn("at", sharding.hilbert_index([F.col(c) for c in "xyz"], bits=3)).orderBy("at").collect()]
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))
    rows = sharding.shard(docs, 7).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in rows) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]
    assert {r["size"] for r in rows if r["doc_id"] == 40} == {16}
    assert sharding.shard(no_docs, 7).count() == 0


def test_quality_rejects_what_differs_from_its_source(spark, vocabulary, docs, no_docs):
    rng = random.Random(9)
    usual = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(30, 300))), "en", "s") for i in range(300)]
    odd = [(300, " ".join(w + "###" for w in vocabulary[:80]), "en", "s"), (301, "few words", "en", "s"), (302, "one two three four five six " * 5, "en", "s")]
    judged = {r.doc_id: r for r in quality.judge(spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string")).collect()}
    assert sum(not judged[i].kept for i in range(300)) <= 3
    assert [(judged[i].base_failed, judged[i].kept) for i in (300, 301, 302)] == [(False, False), (True, False), (True, False)]
    # Words, their characters, symbols, repeated lines and words in repeated windows, worked by hand.
    assert quality.count("a b c d e\n\na b c d e\nx# é") == (12, 13, 1, 1, 10)
    assert quality.count("") == (0, 0, 0, 0, 0)
    assert quality.judge(docs).count() == docs.count() and quality.judge(no_docs).count() == 0


def test_quality_rejects_a_large_group_of_poor_documents(spark, vocabulary):
    rng = random.Random(10)
    write = lambda poor: " ".join(rng.choice(vocabulary) + "##" * (poor and rng.random() < 0.6) for _ in range(rng.randint(30, 200)))
    # A third of the first source is poor; the two others are alike, but for one document.
    sizes = {"s": 300, "t": 199, "u": 200}
    rows = [(1000 * k + i, write(k == 0 and i % 3 == 0), "en", source) for k, (source, n) in enumerate(sizes.items()) for i in range(n)]
    judged = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = Counter(("stu"[r.doc_id // 1000], r.doc_id < 1000 and r.doc_id % 3 == 0) for r in judged.where("kept").collect())
    assert kept["s", True] == 0 and kept["s", False] >= 198
    assert kept["t", False] >= 196 and kept["u", False] >= 197


def test_quality_estimate_equals_an_exhaustive_search(spark):
    rng = np.random.default_rng(11)
    floor = np.diag(np.square(list(quality.LEAST_SPREAD.values())))
    spread = lambda some: np.cov(some.T, bias=True)
    volume = lambda some: np.linalg.det(quality.HALF_FACTOR * spread(some) + floor)
    # Half of each group lies together; of the rest, some are scattered and some lie together elsewhere.
    groups = {f"g{g}": np.vstack([rng.normal(0, 0.3, (7, 4)), rng.normal(0, 4, (3, 4)), rng.normal(9, 0.3, (4, 4))]) for g in range(5)}
    rows = [(name, "", *map(float, p)) for name, points in groups.items() for p in points]
    found = quality.usual_documents(spark.createDataFrame(rows, "lang string, origin string, " + ", ".join(f"{c} double" for c in quality.LEAST_SPREAD)))
    estimates = {r.lang: r for r in found.collect()}
    assert set(estimates) == set(groups)
    for name, points in groups.items():
        core = min((points[list(c)] for c in combinations(range(14), 7)), key=volume)
        away = points - core.mean(axis=0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(quality.HALF_FACTOR * spread(core) + floor), away)
        near = points[distance <= quality.NEAR]
        assert np.allclose(estimates[name].centre, near.mean(axis=0))
        assert np.allclose(np.reshape(estimates[name].covariance, (4, 4)), quality.NEAR_FACTOR * spread(near))


def test_toxicity_learns_pairs_of_neutral_words(spark, vocabulary, docs, no_docs):
    rng = random.Random(4)
    # Made up for the test: the words of a pair are each as frequent in clean as in toxic texts; only together they are toxic.
    pairs = [(f"left{chr(97 + i)}", f"right{chr(97 + i)}") for i in range(12)]
    rows = []
    for i in range(6000):
        words, toxic = [rng.choice(vocabulary) for _ in range(25)], i % 3 == 0
        first = rng.randrange(12)
        second = first if toxic else (first + rng.randrange(1, 12)) % 12
        rows.append((i, " ".join([*words, pairs[first][0], pairs[second][1]]), int(toxic)))
    texts = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:5000]] + [(None, 1), (10**6, 0), (5999, None)], "doc_id long, toxic int")
    model = toxicity.fit(texts, labels)
    caught = [model.score(text) >= 0.5 for _, text, toxic in rows[5000:] if toxic]
    flagged = [model.score(text) >= 0.5 for _, text, toxic in rows[5000:] if not toxic]
    assert sum(caught) / len(caught) > 0.9 and sum(flagged) / len(flagged) < 0.1
    scored = toxicity.score(docs, model)
    assert scored.columns == docs.columns and scored.where("score between 0 and 1").count() == docs.count()
    empty = toxicity.fit(no_docs, labels)
    assert toxicity.score(no_docs, empty).count() == 0 and empty.score("any text") < 0.5


def test_toxicity_sample_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_FITTED", 20)
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), (F.col("id") < 30).cast("int").alias("toxic"))
    chosen, sizes = toxicity.sample_labels(labels)
    assert sizes == {0: 970, 1: 30}
    assert all(10 < n <= 20 for n in Counter(r.label for r in chosen.collect()).values())


def test_licenses_are_found_with_their_spans(spark, docs, no_docs):
    text = "x y. Licensed under the Apache License, Version 2.0.\nfoo RELEASED under the MIT\nLicense. this is licensed text"
    found = licenses.scan(spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string")).collect()
    assert len(found) == 4
    assert {(r.license, r.coverage, text[r.start : r.end]) for r in found} == {
        ("Apache-2.0", 1.0, "Licensed under the Apache License, Version 2.0"),
        ("MIT", 1.0, "RELEASED under the MIT\nLicense"),
    }
    changed = licenses.TemplateIndex(licenses.NOTICES).find("this work is now licensed under the GNU public license, version 3")
    assert [(m.template, round(m.coverage, 2)) for m, _, _ in changed] == [("GPL-3.0-only", 0.92)]
    assert licenses.scan(docs).count() == 0 and licenses.scan(no_docs).count() == 0


def test_benchmark_items_are_found_where_planted(spark, vocabulary, docs, no_docs):
    rng = random.Random(6)
    write = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [write(rng.randint(16, 60)) for _ in range(30)]
    rows, planted = [], set()
    for i in range(120):
        words = write(rng.randint(20, 400))
        if i % 3 == 0:
            item, at = i // 3 % 30, rng.randint(0, len(words))
            copy = list(items[item])
            if i % 2:
                copy[len(copy) // 2] = "changed"
            words[at:at] = copy
            planted.add((i, item))
        rows.append((i, " ".join(words).capitalize() + ".", "en"))
    benchmark = spark.createDataFrame([(i, " ".join(w), "x") for i, w in enumerate(items)] + [(98, None, ""), (99, " ", "")], "item_id long, text string, share string")
    corpus = spark.createDataFrame(rows, "doc_id long, text string, share string")
    assert {(r.id, r.item) for r in decontamination.find_items(corpus, benchmark).collect()} == planted
    assert sorted(r.doc_id for r in decontamination.remove_contaminated(corpus, benchmark).collect()) == [i for i in range(120) if i % 3]
    assert decontamination.remove_contaminated(no_docs, benchmark).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_parts_and_paraphrases_of_long_items_are_found(spark, vocabulary):
    rng = random.Random(12)
    write = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [write(120) for _ in range(20)]
    rows, planted = [], set()
    for i in range(100):
        words, item = write(200), items[i % 20]
        if i < 20:  # the last three fifths of the item
            words[90:90] = item[48:]
        elif i < 40:  # every third word replaced, but for the last ones
            words[90:90] = [w if k % 3 or k > 90 else "reworded" for k, w in enumerate(item)]
        elif i < 60:  # the middle left out
            words[90:90] = item[:40] + item[80:]
        planted |= {(i, i % 20)} if i < 60 else set()
        rows.append((i, " ".join(words)))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    assert {(r.id, r.item) for r in decontamination.find_items(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()} == planted


def test_paraphrases_need_no_ending_but_a_given_answer(spark, vocabulary):
    rng = random.Random(14)
    write = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [write(40) for _ in range(20)]
    # A reworded ending, or words added in the middle and the ending left out; "quux" is the answer, near half of them.
    parts = [w[:30] + write(10) if i % 2 else w[:15] + write(15) + w[15:30] for i, w in enumerate(items)]
    rows = [(i, " ".join(write(100) + part + ["quux"] * (i < 10) + write(100))) for i, part in enumerate(parts)]
    corpus = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w), "quux") for i, w in enumerate(items)], "item_id long, text string, answer string")
    found = decontamination.find_items(corpus, benchmark).collect()
    assert {(r.id, r.item) for r in found} == {(i, i) for i in range(20)}
    answered = decontamination.find_items(corpus, benchmark, answer_col="answer").collect()
    assert {r.id for r in answered} == {r.id for r in found if r.id < 10 or r.share >= decontamination.COPIED}


def test_repeated_items_and_variants_are_found(spark, vocabulary):
    rng = random.Random(13)
    write = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    repeated, question = write(30), write(30)
    items = [repeated] * 10 + [[*question, f"variant{i}"] for i in range(10)] + [write(30) for _ in range(10)]
    texts = [write(100) + part + write(100) for part in (repeated, question, [])]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    corpus = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    found = decontamination.find_items(corpus, benchmark).collect()
    assert sorted((r.id, r.item) for r in found) == [(i // 10, i) for i in range(20)]


def test_pseudonyms_keep_formats_and_can_be_undone(spark, docs, no_docs):
    # All personal data here is made up for the test.
    values = ["4785380592391139", "4785 3805 9239 1139", "152.143.123.131", "+1 (743) 555-3824", "202-555-0143", "1984-02-29", "03.12.1999", "07/04/1976", "1999/12/31", "123-45-6789", "a.b19@mail5.example.com", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"]
    same = ["4785380592391138", "1999-13-01", "2150-01-01", "version 12", "999.1.1.1", ""]
    rows = [(i, f"x {v}. {v}, y") for i, v in enumerate(values)] + [(100 + i, v) for i, v in enumerate(same)] + [(200, None)]
    before = spark.createDataFrame(rows, "doc_id long, text string")
    after = pseudonyms.pseudonymize(before, "k", count_col="n")
    shape = lambda t: "".join("9" if c.isdigit() else c for c in t)
    found = {r.doc_id: r for r in after.collect()}
    for i, value in enumerate(values):
        first, second = found[i].text[2:].removesuffix(", y").split(f". ", 1)
        assert first == second != value and found[i].n == 2
        # The numbers of an address may get longer or shorter.
        assert re.fullmatch(pseudonyms.ADDRESS, first) if i == 2 else len(first) == len(value) and (i >= 10 or shape(first) == shape(value))
    assert [found[100 + i].text for i in range(len(same))] == same and found[200].text is None
    assert found[0].text[2:18] == found[1].text[2:21].replace(" ", "")
    back = pseudonyms.pseudonymize(after, "k", invert=True).select("doc_id", "text")
    assert sorted(back.collect(), key=str) == sorted(before.collect(), key=str)
    assert pseudonyms.pseudonymize(docs, "k").columns == docs.columns and pseudonyms.pseudonymize(no_docs, "k").count() == 0
    numbers = spark.range(1000).select(pseudonyms.permute_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "k", "t").alias("n"))
    assert numbers.distinct().count() == 1000 and numbers.where("length(n) <> 3").count() == 0


def test_the_key_stands_in_no_plan(spark, capsys):
    # The key is made up for the test.
    changed = pseudonyms.pseudonymize(spark.createDataFrame([(1, "on 1984-02-29")], "doc_id long, text string"), "made-up-key")
    assert changed.first().text != "on 1984-02-29"
    for mode in ("extended", "formatted", "codegen"):
        changed.explain(mode)
    shown = capsys.readouterr().out
    assert "Physical Plan" in shown and "made-up-key" not in shown


def test_card_numbers_are_found_between_other_numbers(spark):
    # All card numbers here are made up for the test.
    plain, grouped, short = "4785380592391139", "4785 3805 9239 1139", "3782 822463 10005"
    around = ["{} 12/27", "{} 12/27 123", "order 17 {}", "17 {} 12", "{} 2024-05-01", "3 {}th {}", "{} {}", "tel. 202-555-0143 {}", "2024 {}", "{}-1", "x{}; {} 7"]
    rows = [(i * 10 + j, a.replace("{}", c)) for i, a in enumerate(around) for j, c in enumerate((plain, grouped, short))]
    table = " ".join(str(n % 10) for n in range(30_000))
    before = spark.createDataFrame([*rows, (1000, table), (1001, f"{table} {plain}")], "doc_id long, text string")
    after = pseudonyms.pseudonymize(before, "k")
    alone = pseudonyms.pseudonymize(spark.createDataFrame([(0, plain), (1, grouped), (2, short)], "doc_id long, text string"), "k")
    new = [r.text for r in alone.orderBy("doc_id").collect()]
    found = {r.doc_id: r.text for r in after.collect()}
    for i, a in enumerate(around):
        for j, old in enumerate((plain, grouped, short)):
            text = found[i * 10 + j]
            # Digits that touch a letter are part of a word, so those stay.
            assert text.count(new[j]) == a.count("{}") - a.count("{}th") - a.count("x{}"), (a, old, text)
    assert found[1000] == table and found[1001] == f"{table} {new[0]}"
    assert "2024-05-01" not in found[40] and "202-555-0143" not in found[70]
    back = pseudonyms.pseudonymize(after, "k", invert=True)
    assert {r.doc_id: r.text for r in back.where("doc_id not between 80 and 89").collect()} == {r.doc_id: r.text for r in before.where("doc_id not between 80 and 89").collect()}


@pytest.mark.parametrize("share", [0, 0.2, 2])
def test_common_and_rare_terms_give_one_product(monkeypatch, share):
    rng = np.random.default_rng(4)
    passage = np.sort(np.concatenate([np.arange(50), rng.integers(0, 50, 900)]))
    rows, value = np.minimum(rng.geometric(0.05, len(passage)), 99), rng.random(len(passage)).astype(np.float32)
    matrix, thin = np.zeros((50, 100)), rng.normal(size=(100, 6)).astype(np.float32)
    np.add.at(matrix, (passage, rows), value)
    monkeypatch.setattr(decontamination, "DENSE", share)
    total = np.ones(thin.shape)
    decontamination._add_product(total, thin, passage, rows, value)
    assert np.allclose(total - 1, matrix.T @ matrix @ thin, atol=1e-3)
