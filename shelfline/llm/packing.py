"""Hierarchical packing of tokenized documents into training sequences of several lengths.

Every document goes to the tier of the shortest window that holds it: 4096 tokens, 2048, 1024 and
so on. Long windows are laid out first and their gaps filled from the shorter tiers, the largest
fitting piece first; a piece is cut only where none fits. What is left at the end of a block goes
into ever shorter windows, so that no window needs padding. Windows are then dealt to step groups
of equal token counts.

Each task packs the rows it reads, a bounded block at a time, so nothing is shuffled. Sequences
never span tasks.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import Encoder, as_bytes, batches, documents, tokenizer_file

Piece = tuple[int, int, int]  # length, document's place in the block, start in the document

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("window", pa.int32()), ("step_group", pa.int64()),
])
PIECES_DDL = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, window int, step_group long"


def pack_lengths(lengths: list[int], window: int) -> list[list[Piece]]:
    """Full windows (lists of pieces) that together hold every token of documents so long.

    ``window`` is the longest window, a power of two; each window's total is a power of two up to it.
    """
    full: list[list[Piece]] = []
    pool: dict[int, list[tuple[int, int]]] = {}  # by length: documents and where their pieces start
    lengths_held: list[int] = []  # in order; at most ``window`` different ones

    def put(length: int, doc: int, start: int) -> None:
        if length not in pool:
            pool[length] = []
            insort(lengths_held, length)
        pool[length].append((doc, start))

    def take(at: int) -> Piece:
        length = lengths_held[at]
        piece = (length, *pool[length].pop())
        if not pool[length]:
            del pool[length], lengths_held[at]
        return piece

    for doc, length in enumerate(lengths):
        whole = length - length % window
        full += [[(window, doc, start)] for start in range(0, whole, window)]
        if length > whole:
            put(length - whole, doc, whole)
    while pool:
        first = take(-1)
        tier = 1 << (first[0] - 1).bit_length()
        row, gap = [first], tier - first[0]
        while gap and pool:
            at = bisect_right(lengths_held, gap)
            if at:
                piece = take(at - 1)
            else:
                length, doc, start = take(0)
                piece = (gap, doc, start)
                put(length - gap, doc, start + gap)
            row.append(piece)
            gap -= piece[0]
        full += _powers_of_two(row, tier - gap) if gap else [row]
    return full


def _powers_of_two(row: list[Piece], total: int) -> list[list[Piece]]:
    """Cut one part-filled window into full windows, one for each binary digit of its length."""
    out, rest = [], row[::-1]
    for digit in reversed(range(total.bit_length())):
        if room := total & 1 << digit:
            part = []
            while room:
                length, doc, start = rest.pop()
                take = min(length, room)
                part.append((take, doc, start))
                room -= take
                if take < length:
                    rest.append((length - take, doc, start + take))
            out.append(part)
    return out


def step_groups(totals: list[int], step_tokens: int) -> list[int]:
    """A group for each window so that the groups' token counts are near equal: longest first, to the emptiest."""
    groups = [(0, g) for g in range(max(1, -(-sum(totals) // step_tokens)))]
    out = [0] * len(totals)
    for i in sorted(range(len(totals)), key=lambda i: -totals[i]):
        held, group = groups[0]
        out[i] = group
        heapq.heapreplace(groups, (held + totals[i], group))
    return out


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, window: int = 4096, step_tokens: int = 65_536,
                   block_tokens: int = 4_000_000) -> DataFrame:
    """Pack every row's ``text``, followed by ``end_id``, into full windows of at most ``window`` tokens.

    Returns one row per piece: doc_id, start (its first token in the document), ids (little-endian
    unsigned 32-bit), doc_tokens, sequence_id, offset in the sequence, window (the sequence's length,
    always a power of two) and step_group. A null text counts as empty and gives the end id alone;
    repeated rows are packed once each; columns beside doc_id and text are ignored.
    """
    if window < 1 or window & (window - 1):
        raise ValueError(f"window must be a power of two, not {window}")

    def pack(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder.of(vocabulary), end_id.to_bytes(4, "little")
        made = [TaskContext.get().partitionId() << 40] * 2  # the next sequence and step group

        def blocks():
            held, tokens = [], 0
            for batch in stream:
                for doc_id, text_ids in zip(batch.column(0).to_pylist(), encoder.encode_all(as_bytes(batch.column(1))), strict=True):
                    ids = text_ids + end
                    held.append((doc_id, ids))
                    tokens += len(ids) // 4
                    if tokens >= block_tokens:
                        yield held
                        held, tokens = [], 0
            if held:
                yield held

        def rows():
            for block in blocks():
                windows = pack_lengths([len(ids) // 4 for _, ids in block], window)
                totals = [sum(length for length, _, _ in row) for row in windows]
                groups = step_groups(totals, step_tokens)
                for row, total, group in zip(windows, totals, groups, strict=True):
                    offset = 0
                    for length, doc, start in row:
                        doc_id, ids = block[doc]
                        yield doc_id, start, ids[4 * start : 4 * (start + length)], len(ids) // 4, made[0], offset, total, made[1] + group
                        offset += length
                    made[0] += 1
                made[1] += max(groups) + 1

        return batches(rows(), PIECES)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES_DDL)


def packed_pieces(docs: DataFrame, *also: str) -> DataFrame:
    """Where each piece of each document lies in sequences of up to 4096 tokens, with a checksum of its ids.

    ``also`` names further columns of ``pack_documents`` to return, such as the ids.
    """
    pieces = pack_documents(docs, tokenizer_file(), end_id=2)
    return pieces.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset", "window", "step_group", *also,
    )


def pack_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_pieces(documents(spark, sf_dir))
