"""The whole corpus pipeline over a small folder of made-up tables."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from pitwall.llm import packing, pseudonyms, queries


def test_pipeline_packs_what_its_stages_keep(spark, vocabulary, tmp_path):
    rng = random.Random(21)
    write = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    item = write(30)
    rows, toxic = [], set(range(0, 300, 3))
    for i in range(300):
        rows.append((i, " ".join(write(60) + ["vileword"] * (i in toxic)), "en", "web"))
    card = "4785380592391139"  # made up for the test
    rows += [
        (300, rows[1][1], "en", "web"),
        (301, " ".join(write(40) + item + write(40)), "en", "web"),
        (302, f"pay {card} 12/27 now " + " ".join(write(30)), "en", "web"),
        (303, None, None, None),
        (304, " ".join(write(9000)), "en", "web"),
    ]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string"),
        "labels": ([(i, int(i in toxic)) for i in range(300)], "doc_id long, toxic int"),
        "benchmark": ([(1, " ".join(item))], "item_id long, text string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(305)) - toxic - {300, 301}

    texts = {r.doc_id: r.text or "" for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, tables["documents"][1]), queries.pseudonym_key()).collect()}
    assert card not in texts[302]
    tokenizer = Tokenizer.from_str(queries.tokenizer_file("word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in pieces.items():
        assert ids == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= packing.CAPACITY
