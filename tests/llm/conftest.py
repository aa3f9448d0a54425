"""Documents that the tests make up: nulls, empty and long texts, repeated rows and columns with clashing names."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, fingerprint string, start int"


@pytest.fixture(scope="session")
def vocabulary():
    rng = random.Random(5)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(600)]


@pytest.fixture(scope="session")
def docs(spark, vocabulary):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice((3, 40, 150)))), "en", "a", 1.0, "x", 5) for i in range(40)]
    rows += [(40, None, None, None, None, None, None), (41, "", "en", "b", None, None, None), (42, " \n\t", None, "b", None, None, None)]
    rows += [(43, " ".join(rng.choice(vocabulary) for _ in range(20_000)), "en", "a", None, None, None), rows[0], rows[0], (None, "no id here", "en", "a", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
