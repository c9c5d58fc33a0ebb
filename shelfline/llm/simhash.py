"""SimHash fingerprints and a hierarchical index over them in Gray order.

Two fingerprints that differ in at most ``distance`` bits agree wholly in one of ``distance + 1``
equal blocks of bits. So each distinct fingerprint goes to one index for every block, rotated to
put that block first, and the fingerprints of a block value meet in one task. There they are sorted
by Gray rank, which puts codes with much in common side by side. A binary tree over that order keeps
in each node the bits that all codes below it share. Searching a pair of nodes adds up the shared
bits in which they differ and drops both groups as soon as there are too many; only pairs that last
to the leaves are compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfline.llm.common import as_bytes, documents, saved, with_row_key, without_rows
from shelfline.llm.components import connected_components

LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority, bit by bit, of the XXH64 hashes (seed 42) of a text's word shingles, repeats included.

    A-Z are lower-cased and ASCII white space separates words. A shorter text is one shingle; a text
    without words has fingerprint zero.
    """
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle:
        return xxh64_intdigest(b" ".join(words), 42)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - shingle + 1].tolist()
    hashes = np.array([xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts, ends[shingle - 1 :].tolist(), strict=True)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, place: Column | None = None) -> DataFrame:
    """doc_id, or ``place`` instead, and fingerprint (long, the unsigned value's bits) of every row; a null text counts as empty."""
    name = F.col("doc_id").cast("long").alias("doc_id") if place is None else place.alias("place")

    def prints(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            codes = np.array([fingerprint(x, shingle) for x in as_bytes(batch.column(1))], "u8").view("i8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes)], names=[batch.schema.names[0], "fingerprint"])

    named = docs.select(name, F.col("text").cast("string"))
    return named.mapInArrow(prints, StructType([named.schema[0], StructField("fingerprint", LongType())]))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence, where neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def near_pairs(codes: np.ndarray, block: np.uint64, distance: int, chunk: int = 500_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places i < j of codes (in Gray order) that agree in ``block`` and differ in at most ``distance`` bits.

    Works on ``chunk`` pairs of nodes at a time, deepest first, so memory stays bounded.
    """
    every, some = [codes], [codes]  # bits set in all, and in any, of the codes below each node
    while len(every[-1]) > 1:
        odd = len(every[-1]) % 2
        every.append(np.bitwise_and.reduce(np.pad(every[-1], (0, odd), "edge").reshape(-1, 2), axis=1))
        some.append(np.bitwise_or.reduce(np.pad(some[-1], (0, odd), "edge").reshape(-1, 2), axis=1))
    top = len(every) - 1
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        if len(i) > chunk:
            stack += [(level, i[at : at + chunk], j[at : at + chunk]) for at in range(0, len(i), chunk)]
            continue
        shared = ~(every[level][i] ^ some[level][i]) & ~(every[level][j] ^ some[level][j])
        differ = (every[level][i] ^ every[level][j]) & shared
        keep = ((differ & block) == 0) & (np.bitwise_count(differ) <= distance)
        i, j = i[keep], j[keep]
        if level == 0:
            apart = i != j
            if apart.any():
                yield i[apart], j[apart]
        elif len(i):
            apart, size = i != j, len(every[level - 1])
            i, j = np.concatenate([2 * i, 2 * i, 2 * i + 1, 2 * i[apart] + 1]), np.concatenate([2 * j, 2 * j + 1, 2 * j + 1, 2 * j[apart]])
            inside = (i < size) & (j < size)
            stack.append((level - 1, i[inside], j[inside]))


def _stars(nodes: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Link each node that has a pair to the smallest node it reaches through the pairs."""
    order = np.argsort(nodes, kind="stable")
    place = np.empty(len(nodes), np.int64)
    place[order] = np.arange(len(nodes))
    root = np.arange(len(nodes))
    for i, j in pairs:
        i, j = place[i], place[j]
        while (differ := root[i] != root[j]).any():
            i, j = i[differ], j[differ]
            low, high = np.minimum(root[i], root[j]), np.maximum(root[i], root[j])
            np.minimum.at(root, high, low)
            while (deeper := root[root] != root).any():
                root[deeper] = root[root[deeper]]
    found = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[order][found], nodes[order][root[found]]


def near_links(classes: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect all ``fingerprint`` values within ``distance`` bits; ``node`` names each value."""
    count = distance + 1
    edges = [round(64 * k / count) for k in range(count + 1)]

    def search(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(stream)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        which, node, code = (table.column(c).to_numpy() for c in ("which", "node", "fingerprint"))
        for k in range(count):
            codes, nodes = code[which == k].view("u8"), node[which == k]
            if len(codes) < 2:
                continue
            width, shift = edges[k + 1] - edges[k], edges[k]
            codes = codes if not shift else (codes << np.uint64(64 - shift)) | (codes >> np.uint64(shift))  # the block is now lowest
            codes = codes if width == 64 else (codes << np.uint64(64 - width)) | (codes >> np.uint64(width))  # and now first
            order = np.argsort(gray_rank(codes))
            block = np.uint64(((1 << width) - 1) << (64 - width))
            a, b = _stars(nodes[order], near_pairs(codes[order], block, distance))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], schema=LINKS)

    blocks = F.array(*[
        F.struct(F.lit(k).alias("which"), F.shiftrightunsigned("fingerprint", edges[k]).bitwiseAND((1 << (edges[k + 1] - edges[k])) - 1 if count > 1 else -1).alias("value"))
        for k in range(count)
    ])
    keyed = classes.select("node", "fingerprint", F.explode(blocks).alias("block")).select("block.*", "node", "fingerprint")
    parts = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return keyed.repartition(parts, "which", "value").select("which", "node", "fingerprint").mapInArrow(search, "a long, b long")


def fingerprint_groups(prints: DataFrame, distance: int) -> DataFrame:
    """Each different ``fingerprint`` and its group: the least fingerprint that links of ``distance`` bits or fewer lead to."""
    classes = saved(prints.select("fingerprint").distinct(), "fingerprint-classes")
    found = connected_components(near_links(classes.withColumn("node", F.col("fingerprint")), distance))
    return classes.join(found, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("group"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, at ``distance`` bits or fewer.

    Returns doc_id, fingerprint (16 lowercase hex digits) and component_id, the smallest doc_id that can
    be reached, for every row. Null and blank texts have fingerprint zero and link like any other. Rows
    with a null doc_id link others too; component_id is null only where no row of the group has an id.
    Columns beside doc_id and text are ignored.
    """
    prints = saved(fingerprints(docs, shingle), "fingerprints")
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = saved(fingerprint_groups(prints, distance).join(least, "fingerprint"), "fingerprint-groups")
    named = groups.join(groups.groupBy("group").agg(F.min("least").alias("component_id")), "group").select(F.col("fingerprint").alias("code"), "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("code")).select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of near duplicates, with all columns: that with the smallest doc_id, null last.

    Every row counts by itself, so one of several equal rows stays. Fingerprints and row keys are compared, not texts.
    """
    rows, key = with_row_key(docs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *key)
    # The fingerprint takes the place of the text, and the row's place that of its id.
    prints = saved(fingerprints(rows, shingle, place), "fingerprints")
    best = prints.groupBy("fingerprint").agg(F.min("place").alias("best"), F.count("*").alias("n"))
    groups = saved(fingerprint_groups(prints, distance).join(best, "fingerprint"), "fingerprint-groups")
    firsts = groups.groupBy("group").agg(F.min("best").alias("first"), F.sum("n").alias("n")).where("n > 1")
    crowded = groups.join(firsts.drop("n"), "group").select("fingerprint", "first")
    gone = prints.join(crowded, "fingerprint").where(F.col("place") != F.col("first")).select(*[F.col(f"place.{c}").alias(c) for c in key])
    return without_rows(rows, gone, key)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, three bits."""
    return near_duplicates(documents(spark, sf_dir), shingle=3, distance=3)
