"""Removal of repeated passages, found by winnowing over line hashes.

A window is the shortest run of lines, from any line on or back from any line, that has ``min_words``
words. Each window from a line on selects the smallest line hash in it as a fingerprint, so two texts
that share a run of that many words are guaranteed to share a fingerprint. Fingerprints that occur once
are dropped, which leaves little of most corpora. The positions of the others are joined and their
windows compared whole: a window whose lines all occur earlier is a repeat. Each line of a match lies
in a window from it on or in the one back from the match's last line, so repeated windows cover the
match in full length, which is then deleted from the later text.

A fingerprint or passage that very many texts share is dealt to several tasks. Repeats within one text are
merged in order, so deleting them takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.llm.common import as_bytes, batches, let, saved

WINDOWS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("run", pa.int64()), ("print", pa.int64()), ("selects", pa.int32())])
WINDOWS_DDL = "row long, doc_id long, first int, last int, run long, print long, selects int"


def windows(text: bytes, min_words: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Each window of a text: first and last line, hash of its lines, its fingerprint, and 1 where no earlier window selects that line.

    Lines are compared by their words; lines without words don't count. A window back from a line has the
    fingerprint of the window from its first line on, which it contains.
    """
    from xxhash import xxh64_intdigest

    lines = [(at, words) for at, line in enumerate(text.split(b"\n")) if (words := line.split())]
    hashes = [xxh64_intdigest(b" ".join(words)) for _, words in lines]
    ends = np.cumsum([len(words) for _, words in lines])
    starts = np.concatenate(([0], ends[:-1])) if lines else ends
    last = np.searchsorted(ends, starts + min_words).tolist()
    back = np.searchsorted(starts, ends - min_words, "right") - 1  # first line of the window back from each line
    reach = np.searchsorted(back, np.arange(len(lines) + 1)).tolist()
    chosen, signed = -1, 1 << 63
    for i, j in enumerate(last):
        if j == len(lines):
            break
        if chosen < i:
            at = min(range(i, j + 1), key=hashes.__getitem__)
        else:
            at = min(range(chosen, j + 1), key=hashes.__getitem__)
        for end in (j, *(x for x in range(reach[i], reach[i + 1]) if x != j)):
            run = xxh64_intdigest(np.array(hashes[i : end + 1], "<u8").tobytes())
            yield lines[i][0], lines[end][0], run - signed, hashes[at] - signed, int(end == j and at != chosen)
        chosen = at


def _spread_join(rows: DataFrame, keys: DataFrame, key: str, size: int) -> DataFrame:
    """``rows`` joined to ``keys``, which has each key once and its number of rows as ``n``.

    A key with more than ``size`` rows is dealt to several tasks by a hash of the text and line. There are at most
    as many such keys as ``size`` fits into the rows, so their names can be sent to every task. The rows are
    shuffled at every size, so the cost grows in proportion.
    """
    keys = saved(keys.withColumn("blocks", F.ceil(F.col("n") / size)), "line-keys")
    common = F.broadcast(keys.where("blocks > 1").select(key, "blocks"))
    dealt = rows.join(common, key, "left").withColumn("block", F.coalesce(F.pmod(F.xxhash64("row", "first"), "blocks"), F.lit(0))).drop("blocks")
    copies = keys.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.join(copies.drop("n", "blocks").hint("merge"), [key, "block"]).drop("block")


def kept_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """What stays of each text with repeats: row (a hash of doc_id and text), spans, and rest.

    ``spans`` are the kept lines before and between repeats, as first line (from 0) and count; the lines from
    ``rest`` on are kept too.
    """

    def cut(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in stream:
                for row, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2)), strict=True):
                    for first, last, run, mark, selects in windows(text, min_words):
                        yield row, doc_id, first, last, run, mark, selects

        return batches(rows(), WINDOWS, size=65_536)

    texts = docs.select(_row(docs), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = saved(texts.mapInArrow(cut, WINDOWS_DDL), "line-windows")
    size = -(-found.count() // int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) or 1
    place = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), "row", "first", "last")
    recurring = found.groupBy("print").agg(F.sum("selects").alias("texts"), F.count("*").alias("n")).where("texts > 1").select("print", "n")
    joined = _spread_join(found.drop("selects"), recurring, "print", size)
    earliest = joined.groupBy("run").agg(F.min(place).alias("origin"), F.count("*").alias("n")).where("n > 1")
    later = _spread_join(joined.select("run", "row", "first", "last"), earliest, "run", size).where("row <> origin.row or first > origin.last")
    before = Window.partitionBy("row").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    runs = later.select("row", "first", "last").withColumn("done", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
    span = F.when(F.col("first") > F.col("done"), F.struct(F.col("done").alias("first"), (F.col("first") - F.col("done")).alias("count")))
    return runs.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("spans"), (F.max("last") + 1).alias("rest"))


def _row(docs: DataFrame):
    return F.xxhash64(docs["doc_id"], docs["text"]).alias("row")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Delete every run of whole lines with ``min_words`` words or more that occurs earlier.

    Earlier means a smaller doc_id (null first), or further up in the same text without overlap. All
    rows and columns stay; n_chars, where there is such a column, follows the new text. A text that is nothing
    but repeats becomes empty. Null, empty and shorter texts stay as they are. Rows equal in doc_id
    and text count as one document.
    """
    spans = kept_spans(docs, min_words).select(F.col("row").alias("_row"), F.col("spans").alias("_spans"), F.col("rest").alias("_rest"))
    joined = docs.withColumn("_at", _row(docs)).join(spans, F.col("_at") == F.col("_row"), "left")

    def kept(lines: Column) -> Column:
        parts = F.transform("_spans", lambda span: F.slice(lines, span["first"] + 1, span["count"]))
        return F.array_join(F.concat(F.flatten(parts), F.slice(lines, F.col("_rest") + 1, F.size(lines))), "\n")

    text = F.when(F.col("_row").isNull(), F.col("text")).otherwise(let(F.split("text", "\n"), kept))
    out = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_row").isNull(), F.col("n_chars")).otherwise(F.length("text")))
    return out.select(*docs.columns)


def dedupe_lines(spark, sf_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that an earlier document has."""
    return drop_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
