"""Token ids on disk: one zstandard frame per document, all sharing a trained dictionary.

A written corpus is a folder with

- ``dictionary``: the zstandard dictionary, trained on serialized id arrays;
- ``*.tokens``: shards in ascending doc_id order. A shard holds the documents' frames one after the
  other, then an index of four little-endian 64-bit integers per document (doc_id, where its frame
  ends, its count of ids, the CRC-32 of its ids), then a JSON footer and the footer's length in
  eight bytes. The footer names the id width and the SHA-256 of the dictionary;
- the manifest, a DataFrame: one row per shard with its place in the order, file name and counts.

A reader that wants one short document reads the footer, the index and that document's frame.
Shards go to the folder through ``pyarrow.fs``, so any store it knows can hold them. Every attempt
of a task writes a file of its own and only the files the manifest names count, so lost executors
and repeated tasks leave the corpus right.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.common import Encoder, as_bytes, batches, documents, give_back_memory, saved, tokenizer_file
from shelfline.session import state_dir

FRAMES = pa.schema([("doc_id", pa.int64()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("crc", pa.int64()), ("frame", pa.binary())])
FRAMES_DDL = "doc_id long, shard int, n_tokens long, crc long, frame binary"
MANIFEST = pa.schema([("first_doc_id", pa.int64()), ("shard", pa.int32()), ("file", pa.string()), ("docs", pa.int64()), ("tokens", pa.int64()), ("bytes", pa.int64())])
MANIFEST_DDL = "first_doc_id long, shard int, file string, docs long, tokens long, bytes long"
READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
READ_DDL = "doc_id long, start long, ids binary"


def _folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def _narrow(ids: bytes, width: int) -> bytes:
    return ids if width == 4 else np.frombuffer(ids, "<u4").astype("<u2").tobytes()


def train_dictionary(docs: DataFrame, vocabulary: str, end_id: int, width: int, sample_docs: int = 2000, size: int = 65_536) -> bytes:
    """A zstandard dictionary from the id arrays of about ``sample_docs`` documents, drawn by a hash of doc_id.

    At most 20,000 characters of each sampled document are used. With too little text to train on,
    the serialized arrays themselves serve as the dictionary.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    texts = [r[0] for r in drawn.select(F.substring("text", 1, 20_000)).limit(2 * sample_docs).collect()]
    encoder = Encoder.of(vocabulary)
    arrays = [_narrow(encoder.encode((x or "").encode()) + end_id.to_bytes(4, "little"), width) for x in texts]
    try:
        return zstandard.train_dictionary(size, arrays).as_bytes()
    except zstandard.ZstdError:
        return b"".join(arrays)[:size]


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int, shards: int) -> DataFrame:
    """Encode every ``text``, append ``end_id`` and write the ids to ``folder`` in ascending doc_id order.

    Returns the manifest. Null texts count as empty; null doc_ids come first and read back as null; rows
    with equal doc_id are all written, in no fixed order. An empty table gives an empty manifest.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    width = 2 if Encoder.of(vocabulary).tokenizer.get_vocab_size() <= 65_536 and end_id < 65_536 else 4
    dictionary = train_dictionary(docs, vocabulary, end_id, width)
    digest = hashlib.sha256(dictionary).hexdigest()
    store, top = _folder(folder)
    store.create_dir(top, recursive=True)
    with store.open_output_stream(f"{top}/dictionary") as out:
        out.write(dictionary)
    steps = [i / shards for i in range(1, shards)]
    bounds = sorted(set(docs.approxQuantile("doc_id", steps, 0.2 / shards))) if steps else []

    def encode(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder.of(vocabulary), end_id.to_bytes(4, "little")
        press = zstandard.ZstdCompressor(level=3, dict_data=_shared(dictionary), write_checksum=False)

        def rows():
            for batch in stream:
                places = np.searchsorted(bounds, batch.column(0).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), side="right")
                for doc_id, place, text_ids in zip(batch.column(0).to_pylist(), places.tolist(), encoder.encode_all(as_bytes(batch.column(1))), strict=True):
                    ids = text_ids + end
                    yield doc_id, place, len(ids) // 4, zlib.crc32(ids), press.compress(_narrow(ids, width))
            give_back_memory()

        return batches(rows(), FRAMES)

    def write(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        store, top = _folder(folder)
        index, at, first = [], 0, next((b for b in stream if b.num_rows), None)
        if first is None:
            return
        shard, name = first.column(1)[0].as_py(), f"{uuid.uuid4().hex}.tokens"
        with store.open_output_stream(f"{top}/{name}") as out:
            while first is not None:
                frames = first.column(4).to_pylist()
                ends = at + np.cumsum([len(x) for x in frames])
                ids = first.column(0).fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
                index.append(np.stack([ids, ends, first.column(2).to_numpy(), first.column(3).to_numpy()], axis=1))
                out.write(b"".join(frames))
                at = int(ends[-1])
                first = next((b for b in stream if b.num_rows), None)
            table = np.concatenate(index).astype("<i8")
            footer = json.dumps({"docs": len(table), "width": width, "dictionary": digest}).encode()
            out.write(table.tobytes() + footer + len(footer).to_bytes(8, "little"))
        yield from batches([(int(table[0, 0]), shard, name, len(table), int(table[:, 2].sum()), at)], MANIFEST)

    frames = docs.mapInArrow(encode, FRAMES_DDL).repartitionById(shards, F.col("shard")).sortWithinPartitions("doc_id")
    return saved(frames.mapInArrow(write, MANIFEST_DDL), "token-manifest")


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def read_shard(folder: str, name: str) -> Iterator[tuple[int | None, bytes]]:
    """Each document of a shard: doc_id and its ids as little-endian unsigned 32-bit integers.

    Raises ValueError where the folder's dictionary isn't the one the shard was written with, or ids
    differ from their checksum.
    """
    store, top = _folder(folder)
    with store.open_input_stream(f"{top}/dictionary") as f:
        dictionary = f.read()
    with store.open_input_file(f"{top}/{name}") as f:
        size = f.size()
        length = int.from_bytes(f.read_at(8, size - 8), "little")
        footer = json.loads(f.read_at(length, size - 8 - length))
        if hashlib.sha256(dictionary).hexdigest() != footer["dictionary"]:
            raise ValueError(f"{name} needs another dictionary than {folder} has")
        index = np.frombuffer(f.read_at(32 * footer["docs"], size - 8 - length - 32 * footer["docs"]), "<i8").reshape(-1, 4)
        press, at = zstandard.ZstdDecompressor(dict_data=_shared(dictionary)), 0
        for doc_id, end, _, crc in index.tolist():
            ids = press.decompress(f.read_at(end - at, at))
            if footer["width"] == 2:
                ids = np.frombuffer(ids, "<u2").astype("<u4").tobytes()
            if zlib.crc32(ids) != crc:
                raise ValueError(f"document {doc_id} in {name} is damaged")
            at = end
            yield (None if doc_id == -(1 << 63) else doc_id), ids


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of a written corpus: doc_id, start (ids of all documents before it) and ids."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    shards = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"), (F.row_number().over(Window.orderBy("shard")) - 1).alias("place"))

    def read(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()

        def rows():
            for batch in stream:
                for name, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    for doc_id, ids in read_shard(folder, name):
                        yield doc_id, start, ids
                        start += len(ids) // 4
            give_back_memory()

        return batches(rows(), READ)

    spread = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartitionById(spread, F.col("place") % spread).select("file", "start").mapInArrow(read, READ_DDL)


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read them back: where each document starts, its length and checksum."""
    folder = f"{state_dir(spark)}/tokens-{uuid.uuid4().hex}"
    manifest = write_token_files(documents(spark, sf_dir), folder, tokenizer_file(), end_id=1, shards=int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_token_files(manifest, folder).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
