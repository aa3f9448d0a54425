"""Collocations against a count of every phrase, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitwall.llm import phrases


def counted_one_by_one(rows, longest, min_count, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        n = sum(a for gram, a in count.items() if len(gram) == 1)
        candidates = {gram: a for gram, a in count.items() if len(gram) > 1 and a >= min_count}
        dropped = {
            gram[i : i + k]
            for gram, longer in candidates.items()
            for k in range(2, len(gram))
            for i in range(len(gram) - k + 1)
            if 100 * longer >= 50 * count[gram[i : i + k]]
        }
        scored = []
        for gram in candidates.keys() - dropped:
            a = count[gram]
            score, _, left, r = min((10**6 * a * a // (count[gram[:k]] * count[gram[k:]]), k, count[gram[:k]], count[gram[k:]]) for k in range(1, len(gram)))
            scored.append((-score, -a, " ".join(gram).encode(), left, r))
        found += [(lang, i, p.decode(), -a, left, r, n, -score) for i, (score, a, p, left, r) in enumerate(sorted(scored)[:top], 1)]
    return found


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_are_those_of_a_full_count(spark, longest):
    rng = random.Random(longest)
    words = ["New", "york", "Élan", "a", "b", "c", "naïve", "#", "the x"]
    marks = [" ", " ", " ", "\t", "  ", ". ", ",", "\n"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60)))) for _ in range(120)]
    rows += [("en", "New York city hall " * 40), ("en", None), ("en", ""), (None, " .\n"), rows[0], rows[0]]
    docs = spark.createDataFrame([(lang, text, 7) for lang, text in rows], "lang string, text string, n int")
    found = phrases.mine_phrases(docs, longest=longest, min_count=5, top=40)
    assert sorted(map(tuple, found.collect())) == sorted(counted_one_by_one(rows, longest, 5, 40))


def test_empty_table_has_no_phrases(no_docs):
    assert phrases.mine_phrases(no_docs).count() == 0


def test_only_runs_of_frequent_parts_are_counted(spark):
    docs = spark.createDataFrame([("en", "a b c. " * 4 + "c b a. b a"), ("de", "a b. " * 3)], "lang string, text string")
    share = spark.sparkContext.broadcast
    vocabulary = share(phrases.Vocabulary(phrases.frequent_words(docs, 3, "lang", "text").where("gram != ''").select("lang", "gram").toArrow()))
    pairs = phrases.count_runs(docs, 2, 3, vocabulary, None, "lang", "text")
    assert sorted(r.a for r in pairs.collect()) == [3, 4, 4]
    bitmap = phrases.frequent_places(pairs, 2)
    assert np.unpackbits(bitmap).sum() == 3
    # Of the four words' runs of three, "c b a" has no frequent pair.
    assert [r.a for r in phrases.count_runs(docs, 3, 1, vocabulary, share(bitmap), "lang", "text").collect()] == [4]
