"""Repeated passages against a brute-force search over small made-up texts."""

import random

import pytest

from shelfline.llm.line_dedup import drop_repeated_lines
from tests.llm.made import odd_texts, table, words


def brute_force(texts, least):
    """Delete each run of lines, however long, that has ``least`` words or more and stands anywhere earlier."""
    seen, out = {}, {}
    for doc, text in sorted(texts.items()):
        if text is None:
            out[doc] = None
            continue
        raw = text.split("\n")
        lines = [(i, b" ".join(w), len(w)) for i, line in enumerate(raw) if (w := line.encode().split())]
        gone = set()
        for i in range(len(lines)):
            count, key = 0, 0
            for j in range(i, len(lines)):
                count, key = count + lines[j][2], hash((key, lines[j][1]))
                if count >= least:
                    first = seen.setdefault(key, (doc, lines[j][0]))
                    if first[0] != doc or lines[i][0] > first[1]:
                        gone |= set(range(lines[i][0], lines[j][0] + 1))
        out[doc] = text if not gone else "\n".join(x for i, x in enumerate(raw) if i not in gone)
    return out


def test_short_lines_after_a_long_one_go_too(spark):
    long, short = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(20))
    texts = {1: f"{long}\n{short}\nfirst", 2: f"{long}\n{short}\nsecond", 3: f"{short}\n{long}\n{short}"}
    got = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {1: texts[1], 2: "second", 3: short}


@pytest.mark.parametrize("seed", range(4))
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    pool = [" ".join(f"p{rng.randrange(50)}" for _ in range(rng.randrange(0, 9))) for _ in range(12)]
    runs = [[rng.choice(pool) for _ in range(rng.randrange(1, 6))] for _ in range(8)]
    texts = {}
    for doc in range(60):
        lines = []
        for _ in range(rng.randrange(0, 6)):
            lines += rng.choice(runs) if rng.random() < 0.6 else [f"own{doc} {rng.random()} words here"]
        texts[doc] = "\n".join(lines)
    got = drop_repeated_lines(table(spark, texts, row="clash", runs="clash", print="clash"), min_words=10).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(texts, 10)
    assert all(r.n_chars == len(r.text) and r.runs == "clash" for r in got)


def test_odd_rows(spark):
    texts = odd_texts() | {70: "line\n" * 400}
    docs = table(spark, texts)
    got = drop_repeated_lines(docs).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(texts, 50)
    assert next(r.text for r in got if r.doc_id == 5) == ""
    assert drop_repeated_lines(table(spark, {})).count() == 0
    twice = drop_repeated_lines(table(spark, {4: texts[4]}).union(table(spark, {4: texts[4]}))).collect()
    assert [r.text for r in twice] == [texts[4]] * 2


def test_passages_that_most_texts_share(spark):
    rng = random.Random(7)
    shared = [words(rng, 60), words(rng, 55)]
    texts = {i: f"own{i} start\n{shared[i % 3 % 2]}\n\nown{i} end" for i in range(3000)}
    got = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {i: t if i < 2 else f"own{i} start\n\nown{i} end" for i, t in texts.items()}


def test_very_many_repeats_in_one_text(spark):
    lines = [f"line {i} of a long text" for i in range(60_000)]
    texts = {1: "\n".join(lines), 2: "\n".join(x for i, line in enumerate(lines) for x in ([line, f"new {i}"] if i % 100 == 0 else [line]))}
    got = {r.doc_id: r.text for r in drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {1: texts[1], 2: "\n".join(f"new {i}" if i else f"{lines[0]}\nnew 0" for i in range(0, 60_000, 100))}
