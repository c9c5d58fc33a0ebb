"""Nearest neighbours by largest inner product, over a neighbour graph built by NN-descent.

Each vector starts with its best neighbours in a few random blocks. Then, round by round, the neighbours
of a vector (in both directions) are compared with each other, since neighbours of neighbours tend to
be neighbours; only pairs with a link that is new since the last round are. Where very many vectors link
to one, its neighbours meet in blocks of bounded size, dealt at random anew in each round, and all pairs
of a block are compared. A query starts from its own links and follows those of the best vectors found so far, until its best ones lead no further.

The graph holds each distinct vector once. Vectors travel as one byte per component, once to each
task that needs them; the final scores are exact. The method is approximate: README.md tells the
recall to expect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.common import saved

LINKS_DDL = "a long, b long, score float, fresh boolean"
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("score", pa.float32()), ("fresh", pa.bool_())])


def _decoded(code: pa.ChunkedArray, scale: pa.ChunkedArray) -> np.ndarray:
    flat = np.frombuffer(b"".join(code.to_pylist()), np.int8).reshape(len(code), -1)
    return flat * scale.to_numpy()[:, None]


def _links(a: np.ndarray, b: np.ndarray, score: np.ndarray, fresh: np.ndarray, size: int = 100_000) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(a), size):
        part = slice(at, at + size)
        yield pa.RecordBatch.from_arrays([pa.array(x[part]) for x in (a, b, score.astype(np.float32), fresh)], schema=LINKS)


def _best(a: np.ndarray, b: np.ndarray, score: np.ndarray, fresh: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each a's k best different b, known links before equal fresh ones."""
    order = np.lexsort((fresh, b, a))
    a, b, score, fresh = a[order], b[order], score[order], fresh[order]
    first = np.ones(len(a), bool)
    first[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    a, b, score, fresh = a[first], b[first], score[first], fresh[first]
    order = np.lexsort((b, -score, a))
    a, b, score, fresh = a[order], b[order], score[order], fresh[order]
    rank = np.arange(len(a)) - np.searchsorted(a, a)
    return tuple(x[rank < k] for x in (a, b, score, fresh))


def _whole(work: Callable[[pa.Table], Iterator[pa.RecordBatch]]):
    """Run ``work`` on a task's rows together; how many there are depends on the partitions' number."""

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := [b for b in stream if b.num_rows]:
            yield from work(pa.Table.from_batches(parts))

    return run


def _merged(links: DataFrame, k: int) -> DataFrame:
    def merge(table: pa.Table) -> Iterator[pa.RecordBatch]:
        yield from _links(*_best(*(table.column(c).to_numpy() for c in ("a", "b", "score", "fresh")), k))

    return saved(links.repartition(_parts(links), "a").mapInArrow(_whole(merge), LINKS_DDL), "neighbour-links")


def _parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_vectors(links: DataFrame, points: DataFrame, part: Column, *needed: str) -> DataFrame:
    """``links`` dealt to tasks by ``part``, and to each task once every vector that the columns ``needed`` name there."""
    dealt = links.withColumn("part", part)
    wanted = dealt.select("part", F.explode(F.array(*needed)).alias("point")).distinct()
    vectors = wanted.join(points, "point").select(F.col("point").alias("a"), F.lit(None).cast("long").alias("b"), F.lit(None).cast("float").alias("score"), F.lit(False).alias("fresh"), "part", "code", "scale")
    rows = dealt.select("a", "b", "score", "fresh", "part", F.lit(None).cast("binary").alias("code"), F.lit(None).cast("float").alias("scale"))
    return rows.union(vectors).repartitionById(_parts(links), F.col("part")).drop("part")


def _opened(table: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Ids (sorted) and vectors of a task, and its links with b as a place among them."""
    is_vector = table.column("code").is_valid()
    vectors = table.filter(is_vector).sort_by("a")
    links = table.filter(pc.invert(is_vector))
    ids = vectors.column("a").to_numpy()
    return ids, _decoded(vectors.column("code"), vectors.column("scale")), [
        links.column("a").to_numpy(), np.searchsorted(ids, links.column("b").to_numpy()), links.column("score").to_numpy().copy(), links.column("fresh").to_numpy(),
    ]


def neighbour_graph(points: DataFrame, k: int = 50, rounds: int = 6, block: int = 2048, settled: float = 0.01) -> DataFrame:
    """Links (a, b, score, fresh) from each point to about its k nearest.

    ``points`` has point, code and scale. Tables of up to ``block`` points get exact links. The descent
    ends after ``rounds``, or when less than ``settled`` of the links change.
    """
    count = points.count()
    blocks = -(-count // block) or 1
    deals = 1 if blocks == 1 else 3  # blocks of several deals overlap, which connects the graph

    def start(table: pa.Table) -> Iterator[pa.RecordBatch]:
        place = table.column("block").to_numpy()
        for which in np.unique(place):
            own = table.filter(pa.array(place == which))
            ids, x = own.column("point").to_numpy(), _decoded(own.column("code"), own.column("scale"))
            most = min(-(-k // deals), len(ids) - 1)
            for at in range(0, len(ids) if most else 0, 1024):
                scores = x[at : at + 1024] @ x.T
                scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
                top = np.argpartition(-scores, most - 1, axis=1)[:, :most]
                a = np.repeat(ids[at : at + 1024], most)
                yield from _links(a, ids[top].ravel(), np.take_along_axis(scores, top, 1).ravel(), np.ones(len(a), bool))

    deal = F.explode(F.array(*[F.pmod(F.xxhash64("point", F.lit(d)), F.lit(blocks)) * deals + d for d in range(deals)]))
    dealt = points.withColumn("block", deal).repartition(_parts(points), "block").mapInArrow(_whole(start), LINKS_DDL)
    if blocks == 1:
        return saved(dealt, "neighbour-links")
    links = _merged(dealt, k)

    def compare(table: pa.Table, most: int = 4_000_000) -> Iterator[pa.RecordBatch]:
        """``a`` names a group in which the neighbours ``b`` meet; ``score`` is the least score that b's own list still takes.

        Holds about ``most`` found pairs at once.
        """
        ids, x, (a, b, least, fresh) = _opened(table)
        order = np.lexsort((~fresh, a))
        a, b, least, fresh = a[order], b[order], least[order], fresh[order]
        edges = np.flatnonzero(np.concatenate(([True], a[1:] != a[:-1], [True])))
        found, held = [], 0

        def best() -> Iterator[pa.RecordBatch]:
            i, j, score = (np.concatenate(c) for c in zip(*found, strict=True))
            i, j, score, new = _best(i, j, score, np.ones(len(i), bool), k)
            yield from _links(ids[i], ids[j], score, new)

        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            who, first = np.unique(b[low:high], return_index=True)
            new, need = fresh[low:high][first], least[low:high][first]
            if new.any():
                scores = x[who] @ x[who].T
                i, j = np.nonzero((scores > need[:, None]) & (new[:, None] | new))
                apart = i != j
                found.append((who[i[apart]], who[j[apart]], scores[i[apart], j[apart]]))
                held += len(found[-1][0])
            if held > most:
                yield from best()
                found, held = [], 0
        if found:
            yield from best()

    room = 4 * k
    for turn in range(rounds):
        least = links.groupBy(F.col("a").alias("id")).agg(F.when(F.count("*") < k, float("-inf")).otherwise(F.min("score")).cast("float").alias("least"))
        both = links.select("a", "b", "fresh").union(links.select("b", "a", "fresh"))
        crowded = both.groupBy(F.col("a").alias("hub")).agg(F.ceil(F.count("*") / room).alias("blocks")).where("blocks > 1")
        block = F.coalesce(F.pmod(F.xxhash64("a", "b", F.lit(turn)), F.col("blocks")), F.lit(0))
        groups = both.join(least, F.col("b") == F.col("id")).join(crowded, F.col("a") == F.col("hub"), "left").select(
            F.xxhash64("a", block).alias("a"), "b", F.col("least").alias("score"), (F.col("fresh") | F.col("blocks").isNotNull()).alias("fresh"),
        )
        part = F.pmod("a", F.lit(_parts(points))).cast("int")
        better = _with_vectors(groups, points, part, "b").mapInArrow(_whole(compare), LINKS_DDL)
        links = _merged(links.withColumn("fresh", F.lit(False)).union(better), k)
        if links.where("fresh").count() < settled * k * count:
            break
    return links


def search(queries: DataFrame, links: DataFrame, points: DataFrame, keep: int = 60, width: int = 25, steps: int = 4) -> DataFrame:
    """Greedy search: (a, b, score) with the ``keep`` best points found for each query.

    ``queries`` has the column a, points to start from. Each step follows the links of every query's best
    ``width`` points that it hasn't followed yet.
    """
    beam = links.join(queries, "a", "left_semi").withColumn("fresh", F.lit(True))

    def follow(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, x, (a, b, score, fresh) = _opened(table)
        a = np.searchsorted(ids, a)
        new = np.flatnonzero(np.isnan(score))
        for at in range(0, len(new), 200_000):
            some = new[at : at + 200_000]
            score[some] = np.einsum("ij,ij->i", x[a[some]], x[b[some]])
        score[a == b] = -np.inf
        a, b, score, fresh = _best(a, b, score, fresh, keep)
        yield from _links(ids[a], ids[b], score, fresh)

    best = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    for _ in range(steps):
        ranked = beam.withColumn("rank", F.row_number().over(best))
        front = ranked.where(F.col("fresh") & (F.col("rank") <= width)).select("a", F.col("b").alias("via"))
        if front.isEmpty():
            break
        ahead = front.join(links.select(F.col("a").alias("via"), "b"), "via").select("a", "b").distinct()
        known = ranked.select("a", "b", "score", (F.col("fresh") & (F.col("rank") > width)).alias("fresh"))
        rows = known.union(ahead.select("a", "b", F.lit(float("nan")).cast("float"), F.lit(True)))
        part = F.pmod(F.xxhash64("a"), F.lit(_parts(points))).cast("int")
        beam = saved(_with_vectors(rows, points, part, "a", "b").mapInArrow(_whole(follow), LINKS_DDL), "neighbour-beam")
    return beam.select("a", "b", "score")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, links: int = 50) -> DataFrame:
    """The k nearest rows found for each query row of ``vectors`` (vec_id, embedding), nearest first.

    Nearness is the inner product in double precision; ties go to the smaller vec_id. Vectors that are null
    or zero, or hold a null or non-finite component, take no part, and neither do rows with a null
    vec_id. Shorter vectors count as padded with zeros. Equal vectors each appear, but are searched once.
    Of rows that repeat a vec_id with one vector one counts. Returns query_id, rank, vec_id and score.
    """
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks")).where(F.col("vec_id").isNotNull() & F.coalesce(usable, F.lit(False)))
    rows = saved(rows.dropDuplicates(["vec_id", "embedding"]), "neighbour-rows")
    distinct = rows.groupBy("embedding").agg(F.min("vec_id").alias("point"), F.max("asks").alias("asks"))
    distinct = saved(distinct, "neighbour-points")
    width = distinct.agg(F.max(F.size("embedding"))).first()[0] or 1

    def encode(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            x = np.zeros((batch.num_rows, width))
            for row, vector in zip(x, batch.column(1), strict=True):
                row[: len(vector)] = vector.values.to_numpy()
            scale = np.abs(x).max(axis=1) / 127
            codes = np.round(x / scale[:, None]).astype(np.int8)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(scale.astype(np.float32))], names=["point", "code", "scale"])

    points = saved(distinct.select("point", "embedding").mapInArrow(encode, "point long, code binary, scale float"), "neighbour-codes")
    asked = distinct.where("asks").select(F.col("point").alias("a"))
    found = search(asked, neighbour_graph(points, max(links, k)), points, keep=max(3 * k, links)).select("a", "b").union(asked.select("a", F.col("a").alias("b")))
    x, y = distinct.select(F.col("point").alias("a"), F.col("embedding").alias("x")), distinct.select(F.col("point").alias("b"), F.col("embedding").alias("y"))
    product = F.aggregate(F.zip_with("x", "y", lambda p, q: F.coalesce(p * q, F.lit(0.0))), F.lit(0.0), lambda total, p: total + p)
    scored = found.join(x, "a").join(y, "b").select("a", "b", product.alias("score"))
    same = Window.partitionBy("point").orderBy("vec_id")
    members = rows.join(distinct.select("embedding", "point"), "embedding").select("point", "vec_id", "asks")
    first = members.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).select(F.col("point").alias("b"), "vec_id")
    per_point = scored.join(first, "b").select("a", "vec_id", "score")
    order = Window.partitionBy("a").orderBy(F.desc("score"), "vec_id")
    per_point = per_point.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    answers = members.where("asks").select(F.col("point").alias("a"), F.col("vec_id").alias("query_id")).join(per_point, "a").where("vec_id <> query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every row whose vec_id is divisible by 20."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
