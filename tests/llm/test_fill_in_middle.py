"""Fill-in-middle documents against a version that lists all units with a regular expression."""

import hashlib
import random
import re

import numpy as np
import pytest

from shelfline.llm.fill_in_middle import end_of_unit, fill_in_middle, fill_in_middle_documents, restored, unit_ends
from tests.llm.made import DOCS_DDL, odd_texts, table


def units(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.S)


def brute_force(doc_id, text):
    text = text or ""
    found = units(text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(found), "plain", None, None, text
    a, b = sorted((h1 % (len(found) + 1), h2 % (len(found) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (found[:a], found[a:b], found[b:]))
    if h4 % 100 < 20:
        return len(found), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(found), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("text", ["", "a", "é", "ab cd", "@A[Z`a{z", "abcdefgh", "abcdefghi", "ab\U0001f600cd\U0001f600", "é" * 9 + "word", "\x00a\x00", "x" * 64 + "ÿ"])
def test_every_unit_ends_where_it_should(text):
    ends = unit_ends(text.encode())
    totals = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    found = units(text)
    expected = [len("".join(found[:k]).encode()) for k in range(len(found) + 1)]
    assert [end_of_unit(ends, totals, k) for k in range(len(found) + 1)] == expected
    assert (totals[-1] if len(totals) else 0) == len(found)


def test_equals_brute_force_and_reads_back(spark):
    rng = random.Random(3)
    texts = odd_texts() | {100: "has <S> inside", 101: "<P", 102: "a\r\nb\r\n"}
    texts |= {i: "".join(rng.choice("abAZ é\n\U0001f600'9") for _ in range(rng.randrange(60))) for i in range(200, 600)}
    made = fill_in_middle(table(spark, texts, form="clash", n="clash"))
    rows = made.select("*", restored(made.output, made.form).alias("text")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == brute_force(r.doc_id, texts[r.doc_id])
        assert r.text == (texts[r.doc_id] or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    rows = [(None, "one two three", None, None, None), (None, "one two three", None, None, None), (None, None, None, None, None)]
    made = fill_in_middle(spark.createDataFrame(rows, DOCS_DDL)).collect()
    assert len(made) == 3 and made[0] == made[1] and made[2].output == ""
    assert fill_in_middle(spark.createDataFrame([], DOCS_DDL)).count() == 0


def test_digests_of_a_folder(spark, scratch):
    texts = {1: "Some words, and more.", 2: None, 3: "ünï cödé"}
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    for r in fill_in_middle_documents(spark, scratch).collect():
        assert r.output_sha256 == hashlib.sha256(brute_force(r.doc_id, texts[r.doc_id])[4].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
