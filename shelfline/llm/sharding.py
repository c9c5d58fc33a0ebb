"""Shards of near-equal bytes by a k-d tree over the documents' metadata.

The tree splits all documents at a weighted median, along the dimension in which a node's documents
spread widest, until each leaf holds the target bytes. So documents alike in language, source and
length tend to share a shard.

Medians are found without sorting: a pass over a narrow table sums bytes per node and bin, and the
next pass looks into the one bin that holds the median. All nodes of a level share their passes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.common import documents, saved

#: A row's place along a dimension: 15 bits of the dimension itself, then ties by a checksum of the
#: text (keeping equal texts together), by a hash of doc_id and by one of the row's place in its file,
#: the last 11 of ID_BITS, so that any group can be cut, copies of one row included.
DIMENSION_BITS, TEXT_BITS, ID_BITS, PLACE_BITS = 15, 24, 23, 11
TOP = 1 << (DIMENSION_BITS + TEXT_BITS + ID_BITS)
MOST_SHARDS = 65_536


@dataclass
class Node:
    """A subtree that ``leaves`` shards will share; its median lies in [low, low + width), with ``before`` bytes below."""

    number: int
    leaves: int
    bytes: int
    dimension: int = 0
    low: int = 0
    width: int = TOP
    before: int = 0

    @property
    def want(self) -> float:
        return self.bytes * (self.leaves // 2) / self.leaves


def _scaled(value: Column, low: float, high: float) -> Column:
    top = (1 << DIMENSION_BITS) - 1
    return F.coalesce(F.floor((value - low) * (top / (high - low)) if high > low else F.lit(0)), F.lit(0)).cast("long")


def _named(column: str) -> Column:
    return F.coalesce(F.xxhash64(column), F.lit(0)).bitwiseAND((1 << DIMENSION_BITS) - 1)


def kd_tree_shards(docs: DataFrame, target_bytes: int | None = None, shards: int | None = None, names: tuple[str, ...] = ("source", "lang"), tolerance: float = 0.0005) -> DataFrame:
    """Deal every row to a shard: 0 to ``shards`` - 1, or as many as hold about ``target_bytes`` each.

    A row weighs its text's UTF-8 bytes plus one (null: one). Dimensions are the logarithm of that, doc_id,
    and the columns of ``names`` that the table has, placed by a hash. Returns doc_id, size, text_crc32 (null
    for a null text), shard and slot, which counts from 0 within each shard. Shards differ from the
    mean by ``tolerance`` per level of the tree and one row at most. A table with fewer rows than
    shards leaves some empty; repeated rows and null ids are dealt like others.
    """
    names = tuple(x for x in names if x in docs.columns)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    crc = F.crc32(F.col("text").cast("binary"))
    narrow = saved(docs.select(F.col("doc_id").cast("long"), size.alias("size"), crc.alias("text_crc32"), *[_named(x).alias(f"d{i}") for i, x in enumerate(names)]), "shard-rows")
    total, low, high, most = narrow.agg(F.sum("size"), F.min("doc_id"), F.max("doc_id"), F.max("size")).first()
    shards = shards or max(1, -(-(total or 0) // target_bytes))
    if shards > MOST_SHARDS:
        raise ValueError(f"{shards} shards are more than {MOST_SHARDS}; raise target_bytes")
    dims = [F.col(f"d{i}") for i in range(len(names))] + [
        _scaled(F.log2("size"), 0, log2(most or 1)), _scaled(F.col("doc_id").cast("double"), low or 0, high or 0),
    ]
    low_bits = lambda value, bits: value.bitwiseAND((1 << bits) - 1)
    row = low_bits(F.xxhash64("doc_id"), ID_BITS - PLACE_BITS) * (1 << PLACE_BITS) + low_bits(F.xxhash64("_metadata.row_index"), PLACE_BITS)
    ties = low_bits(F.coalesce(F.col("text_crc32"), F.lit(0)), TEXT_BITS) * (1 << ID_BITS) + row
    placed = narrow.select("doc_id", "size", "text_crc32", F.array(*dims).alias("dims"), ties.alias("ties"), F.lit(1).alias("node"))
    level = [Node(1, shards, total or 0)]
    leaves: list[int] = []
    while True:
        leaves += [n.number for n in level if n.leaves == 1]
        level = [n for n in level if n.leaves > 1]
        if not level:
            break
        _widest(placed, level, len(dims))
        while open_nodes := [n for n in level if n.width > 1 and n.bytes]:
            if not _narrow_down(placed, open_nodes, tolerance * (total / shards)):
                break
        placed = _split(placed, level)
        level = [child for n in level for child in (Node(2 * n.number, n.leaves // 2, n.before), Node(2 * n.number + 1, n.leaves - n.leaves // 2, n.bytes - n.before))]
    leaves.sort(key=lambda n: bin(n)[2:].ljust(40, "0"))  # from left to right
    numbered = docs.sparkSession.createDataFrame([(n, i) for i, n in enumerate(leaves)], "node long, shard int")
    dealt = saved(placed.join(F.broadcast(numbered), "node").select("doc_id", "size", "text_crc32", "shard"), "shards")  # at most MOST_SHARDS leaves
    return _slots(dealt)


def _nodes(placed: DataFrame, nodes: list[Node]) -> DataFrame:
    """``placed`` with the search state of its node; rows of other nodes drop out."""
    rows = [(n.number, n.dimension, n.low, n.width) for n in nodes]
    table = placed.sparkSession.createDataFrame(rows, "at long, dimension int, low long, width long")
    key = F.col("dims")[F.col("dimension")] * (1 << (TEXT_BITS + ID_BITS)) + F.col("ties")
    return placed.join(F.broadcast(table), F.col("node") == F.col("at")).withColumn("key", key)  # at most MOST_SHARDS rows


def _widest(placed: DataFrame, level: list[Node], count: int) -> None:
    """Choose each node's dimension: the one along which its rows spread widest."""
    by_number = {n.number: n for n in level}
    spread = [F.stddev_pop(F.col("dims")[d]).alias(f"s{d}") for d in range(count)]
    for row in placed.groupBy("node").agg(*spread).collect():
        if node := by_number.get(row["node"]):
            node.dimension = max(range(count), key=lambda d: row[f"s{d}"] or 0)


def _narrow_down(placed: DataFrame, nodes: list[Node], tolerance: float) -> bool:
    """One pass: put each node's search into the bin that holds its median. False when all are near enough."""
    bins = max(16, min(4096, (1 << 18) // len(nodes)))
    by_number = {n.number: n for n in nodes}
    step = {n.number: -(-n.width // bins) for n in nodes}
    inside = _nodes(placed, nodes).where("key >= low and key < low + width")
    bin_of = F.expr(f"(key - low) div ((width + {bins - 1}) div {bins})")
    sums: dict[int, list[tuple[int, int]]] = {n.number: [] for n in nodes}
    for row in inside.groupBy("node", bin_of.alias("bin")).agg(F.sum("size").alias("bytes")).collect():
        sums[row["node"]].append((row["bin"], row["bytes"]))
    more = False
    for number, found in sums.items():
        node = by_number[number]
        for place, held in sorted(found):
            if node.before + held >= node.want:
                node.low += place * step[number]
                node.width = min(step[number], node.width - place * step[number])
                if held <= tolerance or node.width == 1:  # the cut goes before or after the whole bin
                    if node.before + held - node.want < node.want - node.before:
                        node.before += held
                        node.low += node.width
                    node.width = 1
                more |= node.width > 1
                break
            node.before += held
        else:
            node.low, node.width = node.low + node.width, 1
    return more


def _split(placed: DataFrame, level: list[Node]) -> DataFrame:
    """Move each row to the child on its side of the median; finished nodes keep theirs."""
    rows = [(n.number, n.dimension, n.low) for n in level]
    table = placed.sparkSession.createDataFrame(rows, "at long, dimension int, low long")
    key = F.col("dims")[F.col("dimension")] * (1 << (TEXT_BITS + ID_BITS)) + F.col("ties")
    node = F.when(F.col("at").isNull(), F.col("node")).otherwise(2 * F.col("node") + (key >= F.col("low")).cast("int"))
    return placed.join(F.broadcast(table), F.col("node") == F.col("at"), "left").select("doc_id", "size", "text_crc32", "dims", "ties", node.alias("node"))


def _slots(dealt: DataFrame, parts: int = 64) -> DataFrame:
    """Number the rows of each shard from 0: in hashed parts first, then after the parts before."""
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part")
    rows = dealt.select("*", part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "part").count().select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")) - 1
    return rows.withColumn("number", number).join(starts, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("number")).alias("slot"))


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return kd_tree_shards(documents(spark, sf_dir), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )
