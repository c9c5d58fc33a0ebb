"""Pieces the corpus operators share: scratch tables, Arrow batches as Python values, word encoding."""

from __future__ import annotations

import ctypes
import os
import sys
import uuid
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators.joins import maybe_broadcast
from shelfline.session import state_dir

#: ASCII white space, which alone separates words; ``bytes.split()`` cuts at the same characters.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The result no longer depends on the steps before it, so a lost executor costs no recomputation.
    """
    path = f"{state_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def as_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def with_row_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """``docs`` with columns that tell each row from all others, and their names.

    They are a 64-bit hash of the file's path and the place in the file, which stay the same however often and wherever
    the rows are read. Rows that don't come straight from Parquet files are written first.
    """
    try:
        return docs.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place")), ["_file", "_place"]
    except AnalysisException:
        return with_row_key(saved(docs, "rows"))


def without_rows(docs: DataFrame, gone: DataFrame, key: list[str]) -> DataFrame:
    """The rows of ``docs`` whose ``key`` isn't in ``gone``. Texts are only shuffled where ``gone`` is too large to send to every task."""
    return docs.join(maybe_broadcast(saved(gone.select(*key), "rows-to-drop"), 1_000_000), key, "left_anti").drop(*key)


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def process_memory(name: str) -> dict:
    """A dict that lasts as long as this process.

    Tasks receive this library's modules and classes by value, so variables in them start anew in each task.
    """
    return vars(sys.modules.setdefault("shelfline process memory", ModuleType("shelfline process memory"))).setdefault(name, {})


#: Punctuation that may follow a word without changing the word's own ids.
TAIL = b"!\"#$%&()*+,-./:;=?@^`~"


class Words(dict):
    """Ids of the words met lately. A word that isn't known yet gets an empty place, to be filled once its ids are.

    Words of the time before (``older``) stay known; those asked for again move here. With ``by_part``,
    a word with punctuation behind it is put together from both.
    """

    def __init__(self, by_part: bool, older: dict[bytes, bytes]):
        self.by_part, self.older = by_part, older
        self.new: dict[bytes, bytearray] = {}
        self.held = 0

    def __missing__(self, word: bytes) -> bytes | bytearray:
        ids = self.older.get(word)
        if ids is None:
            known = [self.get(x, self.older.get(x)) for x in self.parts(word)]
            if None in known:
                return self.new.setdefault(word, bytearray())
            ids = b"".join(known)
        self.keep(word, ids)
        return ids

    def parts(self, word: bytes) -> tuple[bytes, ...]:
        core = word.rstrip(TAIL) if self.by_part else word
        # 0xC3 begins the Latin-1 letters from À to ÿ, and the signs for times and division.
        if len(core) < len(word) and (core[-1:].isalpha() or core[-2:-1] == b"\xc3" and core[-1] not in b"\x97\xb7"):
            return core, word[len(core) :]
        return (word,)

    def keep(self, word: bytes, ids: bytes) -> None:
        self[word] = ids
        self.held += 130 + len(word) + len(ids)  # two objects and a place in the table


class Encoder:
    """Encodes texts with a ``tokenizers`` file into little-endian unsigned 32-bit ids.

    Where white space only separates words and leaves no ids of its own, each distinct word is
    encoded once and looked up afterwards; other vocabularies encode every text as a whole. If the
    vocabulary also ignores case and cuts before punctuation, ``Word,`` is put together from ``word``
    and ``,``. Remembered words take at most about ``MEMORY`` bytes; beyond that, those not met for
    the longest time are forgotten.
    """

    MEMORY = 160_000_000

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        probe = ["The", "cat's", "x,", "é9"]
        self.by_word = self._ids(["The cat's\n\tx,  é9 "])[0] == b"".join(self._ids(probe))
        self.by_part = self._ids(["The.", "X9's,"]) == [b"".join(self._ids(["the", "."])), b"".join(self._ids(["x9's", ","]))]
        if self.by_part:
            probe = [(x, y) for x in ("a", *map(chr, {*range(0xC0, 0x100)} - {0xD7, 0xF7})) for mark in TAIL.decode() for y in (mark, mark + ",")]
            cores, tails = self._ids([x for x, _ in probe]), self._ids([y for _, y in probe])
            self.by_part = self._ids([x + y for x, y in probe]) == [x + y for x, y in zip(cores, tails, strict=True)]
        self.words = Words(self.by_part, {})
        # ASCII words and Latin-1 letters in lower case have nothing to normalize, unless a probe of all characters says so.
        self.plain = self.tokenizer
        if self.by_part:
            self.plain = Tokenizer.from_file(path)
            self.plain.normalizer = None
            probe = [f"{x}{chr(i)}{y}".lower() for i in (*range(33, 127), *range(0xC0, 0x100)) for x, y in (("", ""), ("a", "b"), ("", "9"))]
            if self._ids(probe) != self._ids(probe, self.plain):
                self.plain = self.tokenizer
        # Which ids end a word, for vocabularies that mark them.
        self.last = np.zeros(0, bool)
        if self.by_word and (suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None)):
            vocabulary = self.tokenizer.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            letters = [x for x in map(chr, range(0x100)) if x.isalpha() and x.islower()]
            probe = [f"{x}{y}{z}" for y in letters for x, z in (("", ""), ("a", ""), ("", "a"))]
            if self._ids_of_letters(probe) != self._ids(probe, self.plain):
                self.last = np.zeros(0, bool)

    @classmethod
    def of(cls, path: str) -> Encoder:
        """The encoder of this Python worker, kept from task to task with the words it has learned."""
        opened = process_memory("encoders")
        if path not in opened:
            opened[path] = cls(path)
        return opened[path]

    def _ids(self, texts: list[str], tokenizer=None) -> list[bytes]:
        from array import array

        return [array("I", x.ids).tobytes() for x in (tokenizer or self.tokenizer).encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of_letters(self, words: list[str]) -> list[bytes]:
        """The ids of words that are all letters. One text of them all is cut after each id that ends a word, which costs less."""
        if len(self.last) and words:
            ids = np.array(self.plain.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
            if len(ends) == len(words):
                joined = ids.tobytes()
                return [joined[start:end] for start, end in zip([0, *ends[:-1]], ends, strict=True)]
        return self._ids(words, self.plain)

    def encode_all(self, texts: list[bytes], at_once: int = 200) -> Iterator[bytes]:
        for at in range(0, len(texts), at_once):
            some = texts[at : at + at_once]
            yield from self._encode_words(list(map(self._split, some))) if self.by_word else map(self.encode, some)

    def _encode_words(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        """The ids of texts that are cut into words. Each word is looked up once; those not known yet are encoded together."""
        if self.words.held > self.MEMORY / 2:
            self.words = Words(self.by_part, dict(self.words))
        found = [list(map(self.words.__getitem__, words)) for words in texts]
        new, self.words.new = self.words.new, {}
        parts = list({x for word in new for x in self.words.parts(word) if x not in self.words and x not in self.words.older})
        for at in range(0, len(parts), 10_000):  # cheaper for many than for one
            self._learn(parts[at : at + 10_000])
        for word, place in new.items():
            place[:] = self.words[word]
        return map(b"".join, found)

    def encode(self, text: bytes) -> bytes:
        return next(self._encode_words([self._split(text)])) if self.by_word else self._ids([text.decode()])[0]

    def _split(self, text: bytes) -> list[bytes]:
        """The words, in lower case where that gives the same ids; special tokens do mind case."""
        return (text.lower() if self.by_part and b"<|" not in text else text).split()

    def _learn(self, new: list[bytes]) -> None:
        """Encode words that aren't known yet."""
        letters, plain, other = {}, {}, {}
        for word in new:
            text = word.decode()
            if not text.islower() or not (word.isascii() or text.isalpha() and max(text) <= "\xff"):
                other[word] = text
            elif text.isalpha():
                letters[word] = text
            else:
                plain[word] = text
        for some, ids in (letters, self._ids_of_letters), (plain, lambda texts: self._ids(texts, self.plain)), (other, self._ids):
            for word, found in zip(some, ids(list(some.values())), strict=True):
                self.words.keep(word, found)


def give_back_memory() -> None:
    """Return freed memory to the system. Python workers outlive their tasks, and otherwise keep what the largest one took."""
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError, TypeError):  # only glibc has it
        pass


def batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 4096, weight: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Record batches of at most ``size`` rows and about ``weight`` bytes of binary values each."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += sum(len(x) for x in row if isinstance(x, (bytes, str)))
        if len(held) >= size or total >= weight:
            yield _batch(held, schema)
            held, total = [], 0
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
