"""The class model: exact scores, probabilities that sum to one, and held-out gain on made-up text."""

import math
import random
import zlib
from collections import Counter

import numpy as np

from shelfline.llm.class_model import count_words, exchange, fit, score, score_documents, short
from tests.llm.made import odd_texts, table


def test_base_scores_equal_brute_force(spark):
    texts = odd_texts() | {i: "a b c d" for i in range(80, 90)}
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    out = {i for i in texts if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in tokens.items() if i not in out for w in t)
    total, distinct = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in score_documents(table(spark, texts, word="clash", n="clash")).collect()}
    assert set(got) == set(texts)
    for i, own in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i in out, len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_scores_equal_a_plain_bigram_model_over_the_same_classes(spark):
    rng = random.Random(1)
    texts = {i: " ".join(rng.choice("abcdefgh") * rng.choice([1, 1, 2, 3, 40]) for _ in range(20)) for i in range(40)}
    docs = table(spark, texts)
    counts = count_words(docs)
    model = fit(docs, counts, frequent=12)
    classes = {bytes(r["word"]): (r["n"], r["class"]) for r in model.words.collect()}
    assert {w: n for w, (n, _) in classes.items()} == {bytes(r.word): r.n for r in counts.collect()} and len(model.symbols) < len(classes)
    others, size = len(model.likely) - 1, Counter()
    context = lambda w: model.contexts[model.symbols[w]] if w in model.symbols else others
    tokens = lambda text: [b"", *(short(w) for w in text.encode().split()), b""]
    pairs, sums = Counter(), Counter()
    for text in texts.values():
        row = tokens(text)
        for v, w in zip(row, row[1:]):
            pairs[context(v), classes[w][1]] += 1
            sums[context(v)] += 1
            size[classes[w][1]] += 1

    def probability(v, w):
        if w not in classes:
            return model.unseen
        n, c = classes[w]
        return (1 - model.unseen) * (pairs[context(v), c] + 5 * size[c] / model.total) / (sums[context(v)] + 5) * n / size[c]

    for v in [b"", b"a", b"ccc", b"never"]:
        assert math.isclose(sum(probability(v, w) for w in [*classes, b"never"]), 1)
    asked = texts | {50: "", 51: "never a never never " + "g" * 100, 52: "hhh " * 3}
    for r in score(table(spark, asked), model).collect():
        row = tokens(asked[r.doc_id])
        assert math.isclose(r.score, sum(math.log10(probability(v, w)) for v, w in zip(row, row[1:])), rel_tol=1e-9)


def test_infrequent_words_join_the_class_of_words_in_the_same_places(spark):
    rng = random.Random(3)
    left, right = [f"l{i}" for i in range(60)], [f"r{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    docs = table(spark, {i: " ".join(w for _ in range(50) for w in (rng.choices(left, weights)[0], rng.choices(right, weights)[0])) for i in range(60)})
    model = fit(docs, count_words(docs), frequent=40)
    kinds = {}
    for r in model.words.where("length(word) > 0").collect():
        kinds.setdefault(r["class"], Counter())[bytes(r["word"])[:1]] += 1
    assert sum(min(c[b"l"], c[b"r"]) for c in kinds.values()) <= 4


def test_each_row_gives_one_row(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, "c"), (None, "a"), (None, None)], "doc_id long, text string")
    assert sorted(((r.doc_id or 0), r.n_tokens) for r in score_documents(docs).collect()) == [(0, 1), (0, 2), (1, 2), (1, 3), (1, 3)]


def test_held_out_text_is_more_likely_than_by_single_words(spark):
    rng = random.Random(2)
    left, right = [f"l{i}" for i in range(40)], [f"r{i}" for i in range(40)]
    texts = {i: " ".join(w for _ in range(60) for w in (rng.choice(left), rng.choice(right))) for i in range(200)}
    rows = [r for r in score_documents(table(spark, texts)).collect() if r.held_out]
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows) + 0.2 * sum(r.n_tokens for r in rows)


def test_exchange_finds_alternating_classes():
    n = np.zeros((9, 9))
    n[:4, 4:8], n[4:8, :4] = 5, 5
    label = exchange(n, np.array([0, 0, 0, 1, 1, 1, 0, 1, 2]), 8, 2)
    assert len(set(label[:4])) == len(set(label[4:8])) == 1 and label[0] != label[4]


def test_odd_tables(spark):
    assert score_documents(table(spark, {})).count() == 0
    assert score_documents(spark.sql("select cast(null as long) doc_id, cast(null as string) text")).first().n_tokens == 1
