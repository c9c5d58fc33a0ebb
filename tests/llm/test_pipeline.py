"""The pipeline's stages on small made-up tables."""

import random

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, drop_near_copies, run
from shelfline.llm.common import tokenizer_file
from tests.llm.made import DOCS_DDL, words


def test_one_row_of_each_group_of_copies_stays(spark):
    rng = random.Random(4)
    a, b, c, d = (words(rng, 80) for _ in range(4))
    rows = [(5, a), (5, a), (None, a), (7, a), (None, b), (None, b), (None, b), (None, c), (9, c), (2, c), (3, d)]
    docs = spark.createDataFrame([(i, text, "en", "s", len(text)) for i, text in rows], DOCS_DDL)
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(5, a), (None, b), (2, c), (3, d)} and kept.count() == 4


def test_all_stages_from_texts_to_tokens(spark, scratch):
    rng = random.Random(9)
    texts = {i: f"the {words(rng, 120)} and of\n" for i in range(40)}
    shared = words(rng, 70)
    texts[50], texts[51] = f"{texts[0]}{shared}\nof the first", f"{words(rng, 60)} the end is\n{shared}\n{words(rng, 40)} of the"
    texts[60] = texts[3].replace("w", "W", 1)  # another line, but the same fingerprint
    texts[61], texts[62] = "too short", None
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], DOCS_DDL)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = {}
    for r in run(spark, scratch).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.ids))
    assert 61 not in pieces and 62 not in pieces and 60 not in pieces and set(range(40)) <= set(pieces)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    got = {i: np.frombuffer(b"".join(ids for _, ids in sorted(parts)), "<u4").tolist() for i, parts in pieces.items()}
    for i in range(40):
        assert got[i] == [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 2]
    assert got[51][:-1] == tokenizer.encode(texts[51].replace(shared, ""), add_special_tokens=False).ids  # the passage stays in the earlier text only
    assert [name for name, _ in STAGES] == ["quality rules", "line dedup", "near duplicates", "mixing", "packing"]
