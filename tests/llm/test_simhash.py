"""Fingerprints and near-duplicate groups against brute force on small made-up rows."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shelfline.llm.components import connected_components
from shelfline.llm.simhash import fingerprint, fingerprint_groups, gray_rank, near_duplicates, near_links
from tests.llm.made import odd_texts, table


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    """The smallest node reachable from each node, by repeated passes."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_near_duplicates_equal_brute_force(spark):
    texts = {i: t for i, t in odd_texts().items() if i not in (7,)}
    rng = random.Random(3)
    base = [f"v{rng.randrange(9000)}" for _ in range(1500)]
    for i in range(100, 130):  # near copies with one to three changed words
        copy = list(base)
        for _ in range(rng.randrange(1, 4)):
            copy[rng.randrange(1500)] = "changed"
        texts[i] = " ".join(copy)
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    expected = groups([(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3], prints)
    got = near_duplicates(table(spark, texts, fingerprint="clash", node="clash")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", expected[i]) for i in texts}
    assert len(set(expected.values())) < len(texts) - 10


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_links_reach_every_close_pair(spark, distance):
    rng = random.Random(distance)
    codes = {rng.getrandbits(64) for _ in range(200)} | {0, (1 << 64) - 1}
    for code in list(codes):
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                code ^= 1 << bit
            codes.add(code)
    codes = sorted(codes)
    rng.shuffle(codes)
    rows = [(i, int(np.uint64(c).astype(np.int64))) for i, c in enumerate(codes)]
    links = near_links(spark.createDataFrame(rows, "node long, fingerprint long"), distance)
    pairs = [(i, j) for i in range(len(codes)) for j in range(i) if (codes[i] ^ codes[j]).bit_count() <= distance]
    expected = groups(pairs, range(len(codes)))
    found = groups([(r.a, r.b) for r in links.collect()], range(len(codes)))
    assert found == expected


def test_gray_rank_orders_the_gray_sequence():
    places = np.arange(1024, dtype=np.uint64)
    assert (gray_rank(places ^ (places >> np.uint64(1))) == places).all()


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 60)] + [(3, 3), (200, 150), (61, 60), (60, 59)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges for n in e} - {3}
    expected = groups(edges, nodes | {3})
    assert got == {n: expected[n] for n in nodes}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_tables(spark):
    assert near_duplicates(table(spark, {})).count() == 0
    rows = table(spark, {1: "a b c d"}).union(spark.sql("select cast(null as long), 'a b c d', 'en', 's', 7L")).union(table(spark, {1: "a b c d"}))
    assert [r.component_id for r in near_duplicates(rows).collect()] == [1, 1, 1]
    alone = spark.sql("select cast(null as long) doc_id, 'x y z' text")
    assert near_duplicates(alone).first().component_id is None
    assert fingerprint(b"  ", 3) == 0


def test_a_row_without_id_links_others(spark):
    """Fingerprints 0, 7 and 3f lie three bits apart, one after the other."""
    rows = [(1, 0x0), (None, 0x7), (2, 0x3F), (3, 1 << 40 | 0xFFF)]
    groups = {r.fingerprint: r.group for r in fingerprint_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long"), 3).collect()}
    assert groups == {0: 0, 0x7: 0, 0x3F: 0, 1 << 40 | 0xFFF: 1 << 40 | 0xFFF}
