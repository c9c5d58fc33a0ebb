"""Domain classifier and rates on made-up texts whose domains are known."""

import random

import pytest

from shelfline.llm.mixing import mix, mixing_rates
from tests.llm.made import table, words

LABELS = "doc_id long, quality int, toxic int"


def corpus(count=600, seed=1):
    """Invented documents: a tenth hold one of three stand-ins for abusive words, a tenth are full of symbols."""
    rng = random.Random(seed)
    texts, labels = {}, []
    for i in range(count):
        text, kind = words(rng, rng.randrange(30, 90)), rng.randrange(10)
        if kind == 0:
            text += " " + rng.choice(["badone", "badtwo", "badthree"]) + " badone"
        elif kind == 1:
            text = text.replace(" ", "$$ ")
        texts[i] = text
        labels.append((i, int(kind != 1), int(kind == 0)))
    return texts, labels


def test_held_out_domains_and_targets(spark):
    texts, labels = corpus()
    known = spark.createDataFrame([x for x in labels if x[0] % 2], LABELS)
    weights = {"good": 0.7, "poor": 0.25, "toxic": 0.05}
    rows = mixing_rates(table(spark, texts, rate="clash", tokens="clash"), known, weights).collect()
    truth = {i: "toxic" if toxic else "good" if quality else "poor" for i, quality, toxic in labels}
    right = sum(max(weights, key=lambda d: r[d]) == truth[r.doc_id] for r in rows if r.doc_id % 2 == 0)
    assert len(rows) == len(texts) and right > 0.95 * len(texts) / 2
    total = sum(r.tokens for r in rows)
    assert total == sum(len(t.split()) for t in texts.values()) and all(r.rate >= 0 and abs(r.copies - r.rate) < 1 for r in rows)
    for domain, weight in weights.items():
        assert sum(r.tokens * r.rate * r[domain] for r in rows) == pytest.approx(weight * total, abs=0.02 * total)


def test_mix_keeps_good_rows_whole(spark):
    texts, labels = corpus(seed=2)
    docs = table(spark, texts, copies="clash")
    kept = mix(docs, spark.createDataFrame(labels, LABELS), {"good": 0.95, "poor": 0.05, "toxic": 0.0})
    ids = {r.doc_id for r in kept.collect()}
    assert kept.columns == docs.columns
    good, toxic = {i for i, q, t in labels if q and not t}, {i for i, _, t in labels if t}
    assert len(good & ids) > 0.99 * len(good) and len(toxic & ids) < 0.1 * len(toxic)


def test_mix_keeps_good_rows_above_their_weight(spark):
    texts, labels = corpus(seed=3)
    good = {i for i, quality, toxic in labels if quality and not toxic}
    some = good | set(sorted(set(texts) - good)[:6])
    docs = table(spark, {i: texts[i] for i in some})
    ids = {r.doc_id for r in mix(docs, spark.createDataFrame([x for x in labels if x[0] in some], LABELS), {"good": 0.8, "poor": 0.2, "toxic": 0.0}).collect()}
    assert len(good & ids) > 0.99 * len(good)


def test_odd_tables(spark):
    none = spark.createDataFrame([], LABELS)
    texts = {1: None, 2: "", 3: "a b", 4: "a b"}
    got = {r.doc_id: r for r in mixing_rates(table(spark, texts), none).collect()}
    assert {i: r.tokens for i, r in got.items()} == {1: 0, 2: 0, 3: 2, 4: 2} and got[3].good == pytest.approx(1 / 3)
    assert mixing_rates(table(spark, {}), none).count() == 0
    half = spark.createDataFrame([(3, None, None), (4, 1, 0)], LABELS)
    assert mix(table(spark, texts).union(spark.sql("select cast(null as long), 'x', 'en', 's', 1L")), half).where("doc_id is null").count() == 1
