"""Fill-in-middle documents: a text's middle part moves to its end, behind marks, for infilling models.

A text is cut between units: runs of ASCII letters, or single other characters. The units are never listed.
UTF-8 bytes are read eight at a time as one unsigned integer; a few arithmetic operations mark each byte
that ends a unit, a population count tells how many ends a word of eight bytes holds, and a search in
their running total finds the word of the wanted end. Only inside that word are marks looked at one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import as_bytes, batches, documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

MADE = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.binary())])
MADE_DDL = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary"


def _each(byte: int) -> np.uint64:
    """``byte`` in all eight bytes of a word."""
    return np.uint64(byte * 0x0101010101010101)


TOP, LOW, CASE = _each(0x80), _each(0x7F), _each(0x20)
FROM_A, PAST_Z = _each(0x80 - ord("a")), _each(0x80 - ord("z") - 1)


def _next(marks: np.ndarray) -> np.ndarray:
    """The marks of the byte after each byte."""
    out = marks >> np.uint64(8)
    out[:-1] |= marks[1:] << np.uint64(56)
    return out


def unit_ends(text: bytes) -> np.ndarray:
    """Words of eight bytes of ``text`` in which the top bit of each byte says whether a unit ends there.

    A unit ends unless the next byte continues its character, or both bytes are letters.
    """
    words = np.frombuffer(text + bytes(-len(text) % 8), "<u8")
    lower = (words | CASE) & LOW
    letters = (lower + FROM_A) & ~(lower + PAST_Z) & ~words & TOP
    continues = words & ~(words << np.uint64(1)) & TOP
    ends = TOP & ~(_next(continues) | (letters & _next(letters)))
    if len(text) % 8:
        ends[-1] &= np.uint64((1 << 8 * (len(text) % 8)) - 1)
    return ends


def end_of_unit(ends: np.ndarray, totals: np.ndarray, count: int) -> int:
    """How many bytes the first ``count`` units take; ``totals`` are the running counts of ``ends``."""
    if not count:
        return 0
    word = int(np.searchsorted(totals, count))
    marks = int(ends[word])
    for _ in range(count - (int(totals[word - 1]) if word else 0) - 1):
        marks &= marks - 1  # clears the lowest mark
    return 8 * word + (marks & -marks).bit_length() // 8


def _characters(part: bytes) -> int:
    return len(part.decode("utf-8", "replace"))


def rearranged(doc_id: int | None, text: bytes, seed: int, plain: int, suffix_first: int) -> tuple:
    """The row of one document; all draws come from a hash of ``seed`` and its id."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    first, second, form, order = np.frombuffer(drawn[:16], ">u4").tolist()
    ends = unit_ends(text)
    totals = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    n = int(totals[-1]) if len(totals) else 0
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    if not text or form % 100 >= 100 - plain or any(m in text for m in marks):
        return doc_id, n, "plain", None, None, text
    a, b = sorted(end_of_unit(ends, totals, draw % (n + 1)) for draw in (first, second))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < suffix_first:
        form, output = "spm", b"".join((marks[1], suffix, marks[0], prefix, marks[2], middle))
    else:
        form, output = "psm", b"".join((marks[0], prefix, marks[1], suffix, marks[2], middle))
    return doc_id, n, form, _characters(prefix), _characters(middle), output


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Move the middle of each row's ``text`` to its end; ``plain`` percent of the texts stay as they are.

    Returns doc_id, n (units of the text), form, prefix_chars, middle_chars and output. Form ``psm`` is
    prefix, suffix, middle, each behind its mark; ``spm``, for ``suffix_first`` percent of the others, begins with
    the suffix. An empty or null text, and one that holds a mark itself, is ``plain``: output is the text, and
    both counts are null. Equal rows give equal rows, rows with a null doc_id are all drawn alike, and other
    columns are ignored.
    """

    def rearrange(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in stream:
                for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1)), strict=True):
                    yield rearranged(doc_id, text, seed, plain, suffix_first)

        return batches(rows(), MADE)

    made = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rearrange, MADE_DDL)
    return made.withColumn("output", F.col("output").cast("string"))


def restored(output: Column, form: Column) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    whole = {name: F.concat(*[F.get(parts, i) for i in places]) for name, places in order.items()}
    return F.when(form == "psm", whole["psm"]).when(form == "spm", whole["spm"]).otherwise(output)


def fill_in_middle_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in fill-in-middle form: where they were cut, and checksums of the output and of the text read back from it."""
    made = fill_in_middle(documents(spark, sf_dir), seed=1)
    text = restored(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"),
    )
