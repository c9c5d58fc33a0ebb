"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

``run`` applies the stages to the documents table. Each stage's result is written below the shared
checkpoint folder and read again, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.llm.common import documents, saved
from shelfline.llm.line_dedup import drop_repeated_lines
from shelfline.llm.mixing import mix
from shelfline.llm.packing import packed_pieces
from shelfline.llm.quality import keep_good
from shelfline.llm.simhash import first_of_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that fail no quality rule."""
    return keep_good(docs)


def drop_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages of 50 words or more that an earlier document has."""
    return drop_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest doc_id, null last."""
    return first_of_near_duplicates(docs, shingle=3, distance=3)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents so that good, poor and toxic text come near their target weights."""
    return mix(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; ``ids`` holds a piece's tokens as little-endian unsigned 32-bit integers."""
    return packed_pieces(docs, "ids")


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_passages),
    ("near duplicates", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
