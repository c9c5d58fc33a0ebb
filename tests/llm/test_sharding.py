"""Shards over small made-up tables: every row once, near-equal bytes, gapless slots."""

import random
import zlib
from collections import defaultdict

import pytest

from shelfline.llm.sharding import kd_tree_shards
from tests.llm.made import odd_texts, table, words


def sizes(rows):
    held = defaultdict(int)
    for r in rows:
        held[r.shard] += r.size
    return held


@pytest.mark.parametrize("shards", [1, 5, 16])
def test_even_shards(spark, shards):
    rng = random.Random(shards)
    texts = {i: words(rng, rng.randrange(1, 60)) for i in range(3000)} | {i: "the same text" for i in range(5000, 7000)}
    rows = kd_tree_shards(table(spark, texts, dims="clash", node="clash", shard="clash"), shards=shards).collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    held = sizes(rows)
    mean = sum(held.values()) / shards
    assert set(held) == set(range(shards)) and all(abs(x - mean) < 0.01 * mean + 400 for x in held.values())
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


@pytest.mark.parametrize("copied", ["7L", "cast(null as long)"])
def test_copies_of_one_row_are_spread(spark, copied):
    docs = spark.sql(f"select if(id < 4000, {copied}, id) doc_id, if(id < 4000, 'one row, many times', concat('text ', id)) text from range(8000)")
    held = sizes(kd_tree_shards(docs, shards=8).collect())
    assert len(held) == 8 and max(held.values()) < 1.1 * min(held.values())


def test_target_bytes_and_odd_rows(spark):
    texts = odd_texts()
    docs = table(spark, texts).union(table(spark, {4: texts[4], 0: None})).union(spark.sql("select cast(null as long), 'no id', cast(null as string), cast(null as string), 5L"))
    rows = kd_tree_shards(docs, target_bytes=100_000).collect()
    assert len(rows) == len(texts) + 3 and len({(r.shard, r.slot) for r in rows}) == len(rows)
    assert [r.size for r in rows if r.doc_id == 0] == [1, 1]
    assert kd_tree_shards(table(spark, {}), shards=4).count() == 0
    assert kd_tree_shards(table(spark, {1: "a", 2: None}), shards=8).count() == 2
