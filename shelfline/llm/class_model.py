"""Brown class-based bigram language model.

Exchange clustering puts words into classes by the words around them. The most frequent words start:
they exchange classes one by one until none moves. All other words then join the class that makes
their own predecessors most likely, in rounds over the whole corpus, and the first words move again
with them. The number of classes grows with the cube root of the vocabulary.

The probability of a word is that of its class after the class before it, times that of the word
within its class. Words outside the frequent ones have their own class where they are predicted; as
predecessors they share one context.

Counts cover every training document. The frequent words, a table of bounded size, go to every task.
Figures of the other words stay distributed and are joined to the documents that use them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import as_bytes, batches, documents, saved, with_row_key

END = b""  # ends every document; no word is empty
LONGEST = 64  # bytes; longer words are known by a digest, which starts with a space as no word does

COUNTS = pa.schema([("word", pa.binary()), ("n", pa.int64())])
BIGRAMS = pa.schema([("pair", pa.int64()), ("n", pa.int64())])
FOLLOWS = pa.schema([("word", pa.binary()), ("before", pa.int32()), ("n", pa.int64())])
PARTS = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("word", pa.binary()), ("before", pa.int32()), ("n", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64())])
PARTS_DDL = "row long, doc_id long, word binary, before int, n long, known long, base double, score double"


@dataclass
class ClassModel:
    """The frequent words with their figures, and all words of the training documents as a table."""

    symbols: dict[bytes, int]  # frequent word -> its place in the arrays below
    counts: np.ndarray
    contexts: np.ndarray  # class of each frequent word as a predecessor; the class after the last one holds all other words
    classes: np.ndarray  # class of each frequent word where it is predicted
    likely: np.ndarray  # log10 of a class after a context, less log10 of the class's tokens
    words: DataFrame  # word, n, class
    total: int
    distinct: int
    unseen: float  # probability of a word that training didn't show


def short(word: bytes) -> bytes:
    return word if len(word) <= LONGEST else b" " + md5(word, usedforsecurity=False).digest()


def places(words: list[bytes], get: Callable[[bytes, int], int]) -> np.ndarray:
    """The place of each word among the frequent ones, or -1. Shortens the others in ``words``."""
    found = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
    for i in np.flatnonzero(found < 0).tolist():
        if len(words[i]) > LONGEST:
            words[i] = short(words[i])
            found[i] = get(words[i], -1)
    return found


def count_words(docs: DataFrame, most: int = 400_000) -> DataFrame:
    """How often each lower-case word, and the end of a document, occurs. Tasks hold up to about ``most`` words at once."""

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in stream:
            for text in as_bytes(batch.column(0)):
                seen.update(text.lower().split())
                seen[END] += 1
                if len(seen) > most:
                    yield from batches(((short(w), n) for w, n in seen.items()), COUNTS, size=65_536)
                    seen = Counter()
        yield from batches(((short(w), n) for w, n in seen.items()), COUNTS, size=65_536)

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """All words at or above the count that leaves at most ``most`` of them, in order of count."""
    step = F.floor(F.log2("n") * 8)
    left, least = most, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= row["count"]
        if left < 0:
            break
        least = row["step"]
    rows = [] if least is None else counts.where(step >= least).collect()
    return sorted(((bytes(r.word), r.n) for r in rows), key=lambda x: (-x[1], x[0]))


def count_bigrams(docs: DataFrame, ids: dict[bytes, int], size: int) -> np.ndarray:
    """How often each symbol follows each other one; words without an id count as the last symbol."""
    shared = docs.sparkSession.sparkContext.broadcast(ids)

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, get, end = np.zeros(size * size, np.int64), shared.value.get, shared.value.get(END, size - 1)
        for batch in stream:
            for text in as_bytes(batch.column(0)):
                words = text.lower().split()
                row = np.fromiter((get(w, size - 1) for w in words), np.int64, len(words))
                row = np.concatenate(([end], row, [end]))
                np.add.at(cells, row[:-1] * size + row[1:], 1)
        found = np.flatnonzero(cells)
        for at in range(0, len(found), 65_536):
            some = found[at : at + 65_536]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(cells[some])], schema=BIGRAMS)

    table = docs.select("text").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[table.column("pair").to_numpy()] = table.column("n").to_numpy()
    return out.reshape(size, size)


def exchange(bigrams: np.ndarray, start: np.ndarray, movable: int, classes: int, sweeps: int = 6) -> np.ndarray:
    """Move each of the first ``movable`` words to the class that raises the class bigrams' likelihood most, until none moves.

    ``start`` gives every symbol's first class. Only the first ``classes`` classes exchange words.
    """
    label, k = start.copy(), int(start.max()) + 1
    member = np.eye(k)[label]
    after, before = bigrams @ member, bigrams.T @ member  # of each word: counts by the class after and before it
    pairs = member.T @ after
    gain = lambda x: np.where(x > 0, x * np.log(np.maximum(x, 1)), 0.0)
    for _ in range(sweeps):
        moved = 0
        for w in range(movable):
            old, own, n_out, n_in = label[w], bigrams[w, w], after[w].copy(), before[w].copy()
            n_out[old] -= own
            n_in[old] -= own
            pairs[old] -= n_out
            pairs[:, old] -= n_in
            pairs[old, old] -= own
            rows, columns = pairs[:classes] + n_out, pairs[:, :classes].T + n_in
            value = (gain(rows) - gain(pairs[:classes])).sum(1) + (gain(columns) - gain(pairs[:, :classes].T)).sum(1)
            corner = np.arange(classes)
            now = pairs[corner, corner]
            value += gain(now + n_out[:classes] + n_in[:classes] + own) - gain(now + n_out[:classes]) - gain(now + n_in[:classes]) + gain(now)
            sums, more = pairs.sum(1)[:classes], n_out.sum() + own
            sums_in, more_in = pairs.sum(0)[:classes], n_in.sum() + own
            value -= gain(sums + more) - gain(sums) + gain(sums_in + more_in) - gain(sums_in)
            new = int(value.argmax())
            if value[new] <= value[old] + 1e-9:
                new = old
            pairs[new] += n_out
            pairs[:, new] += n_in
            pairs[new, new] += own
            if new != old:
                moved += 1
                label[w] = new
                after[:, old] -= bigrams[:, w]
                after[:, new] += bigrams[:, w]
                before[:, old] -= bigrams[w]
                before[:, new] += bigrams[w]
        if not moved:
            break
    return label


def count_contexts(docs: DataFrame, words: list[bytes], contexts: np.ndarray, others: int, rare: bool) -> DataFrame:
    """How often each word follows each context: word, before, n. Without ``rare``, only frequent words are counted.

    ``contexts`` has the class of each frequent word; all other words are context ``others``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, contexts))

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = shared.value
        symbols, column = {w: i for i, w in enumerate(names)}, pa.array(names, pa.binary())
        kinds = np.append(kinds, others)  # place -1 is any other word
        start = kinds[symbols.get(END, -1)]
        held: list[np.ndarray] = []
        size = 0

        def counted() -> Iterator[pa.RecordBatch]:
            cells, n = np.unique(np.concatenate(held), return_counts=True)
            for at in range(0, len(cells), 65_536):
                some = cells[at : at + 65_536]
                yield pa.RecordBatch.from_arrays([column.take(pa.array(some // (others + 1))), pa.array((some % (others + 1)).astype(np.int32)), pa.array(n[at : at + 65_536])], schema=FOLLOWS)

        for batch in stream:
            lone: list[bytes] = []
            lone_before = [np.zeros(0, np.int64)]
            for text in as_bytes(batch.column(0)):
                tokens = text.lower().split()
                tokens.append(END)
                at = places(tokens, symbols.get)
                before = np.concatenate(([start], kinds[at[:-1]]))
                known = at >= 0
                held.append(at[known] * (others + 1) + before[known])
                size += len(at)
                if rare:
                    lone.extend(tokens[i] for i in np.flatnonzero(~known).tolist())
                    lone_before.append(before[~known])
                if size > 8_000_000:
                    yield from counted()
                    held, size = [], 0
            if lone:
                yield pa.RecordBatch.from_arrays([pa.array(lone, pa.binary()), pa.array(np.concatenate(lone_before).astype(np.int32)), pa.array(np.ones(len(lone), np.int64))], schema=FOLLOWS)
        if held:
            yield from counted()

    return docs.select("text").mapInArrow(count, "word binary, before int, n long").groupBy("word", "before").agg(F.sum("n").alias("n"))


def choose_classes(follows: DataFrame, likely: np.ndarray) -> DataFrame:
    """Each word's total, its class, and how often it follows each context: word, n, class, after.

    A word takes the class that makes it most likely after its own predecessors; ties go to the smaller class.
    """
    shared = follows.sparkSession.sparkContext.broadcast(likely)

    def choose(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = shared.value.argmax(1)  # the choice of words that follow one context only
        for batch in stream:
            after = batch.column(2)
            pairs, lengths = after.flatten(), after.value_lengths().to_numpy(zero_copy_only=False)
            before, n = (pairs.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            best, several = np.zeros(len(after), np.int32), lengths > 1
            mixed = np.repeat(several, lengths)
            best[~several] = alone[before[~mixed]]
            seen = np.zeros((several.sum(), len(shared.value)))
            seen[np.repeat(np.arange(len(seen)), lengths[several]), before[mixed]] = n[mixed]
            best[several] = (seen @ shared.value).argmax(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(best), after], names=["word", "n", "class", "after"])

    rows = follows.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("before", "n")).alias("after"))
    return rows.mapInArrow(choose, "word binary, n long, class int, after array<struct<before: int, n: long>>")


def class_likelihood(pairs: np.ndarray) -> np.ndarray:
    """log10 of each class after each context, smoothed by the classes' own shares, less log10 of the class's tokens."""
    tokens = pairs.sum(0)
    share = tokens / max(tokens.sum(), 1)
    after = (pairs + 5 * share) / (pairs.sum(1, keepdims=True) + 5)
    return np.where(tokens > 0, np.log10(np.maximum(after, 1e-300)) - np.log10(np.maximum(tokens, 1)), -1e3)


def fit(docs: DataFrame, counts: DataFrame, frequent: int = 100_000, rounds: int = 2) -> ClassModel:
    """Learn the model from training ``docs`` and their word ``counts``.

    ``frequent`` bounds the words whose figures every task holds. Every word is put into a class by its
    neighbours, frequent or not.
    """
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    ranked = frequent_words(counts, frequent)
    words, numbers = [w for w, _ in ranked], np.array([n for _, n in ranked], np.int64)
    symbols = {w: i for i, w in enumerate(words)}
    k = max(1, min(round(distinct ** (1 / 3)), len(words)))
    first = min(8 * k, len(words))
    bigrams = count_bigrams(docs, dict(zip(words[:first], range(first), strict=True)), first + 1)
    label = exchange(bigrams, np.append(np.arange(first) % k, k), first, k)
    member = np.eye(k + 1)[label]
    pairs = (member.T @ bigrams @ member)[:, :k]
    classes = np.full(len(words), k)
    classes[:first] = label[:first]
    for i in range(rounds):
        contexts, last = classes, i == rounds - 1
        chosen = saved(choose_classes(count_contexts(docs, words, contexts, k, rare=last), class_likelihood(pairs)), "word-classes")
        pairs = np.zeros((k + 1, k))
        for r in chosen.select("class", F.inline("after")).groupBy("before", "class").agg(F.sum("n").alias("n")).collect():
            pairs[r["before"], r["class"]] = r["n"]
        classes = np.full(len(words), k)
        for r in chosen.where(F.col("n") >= int(numbers.min(initial=total + 1))).select("word", "class").collect():
            classes[symbols[bytes(r["word"])]] = r["class"]
    return ClassModel(symbols, numbers, contexts, classes, class_likelihood(pairs), chosen.select("word", "n", "class"), total, distinct, (once + 1) / (total + 2))


def score(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Token counts and log10 probabilities of each row: doc_id, n_tokens, n_known, base_score (single words, add one) and score.

    A word that training didn't show has the share of training tokens whose word occurred once.
    """
    spark, others = docs.sparkSession, len(model.likely) - 1
    known_share = float(np.log10(1 - model.unseen))
    place = model.classes, model.contexts
    own = np.log10(np.maximum(model.counts, 1)) + known_share
    shared = spark.sparkContext.broadcast((model.symbols, *place, own, np.log10(model.counts + 1), model.likely))

    def parts(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, classes, contexts, own, base, likely = shared.value
        kinds = np.append(contexts, others)
        start = kinds[symbols.get(END, -1)]

        def piece(batch, at, words, before, *figures):
            values = [pa.array(x, t) for x, t in zip((words, before, *figures), PARTS.types[2:], strict=True)]
            return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), *values], schema=PARTS)

        def rare_words(batch, at, words, before):
            none = np.zeros(len(words))
            return piece(batch, np.concatenate(at), words, np.concatenate(before), none + 1, none, none, none)

        for batch in stream:
            at, rare, rare_before, sums = [], [], [], []
            for i, text in enumerate(as_bytes(batch.column(2))):
                words = text.lower().split()
                words.append(END)
                found = places(words, symbols.get)
                before = np.concatenate(([start], kinds[found[:-1]]))
                seen = found >= 0
                known = found[seen]
                sums.append((len(found), len(known), base[known].sum(), (likely[before[seen], classes[known]] + own[known]).sum()))
                rare.extend(words[j] for j in np.flatnonzero(~seen).tolist())
                rare_before.append(before[~seen])
                at.append(np.full(len(rare_before[-1]), i))
                if len(rare) > 65_536:
                    yield rare_words(batch, at, rare, rare_before)
                    at, rare, rare_before = [], [], []
            if rare:
                yield rare_words(batch, at, rare, rare_before)
            if sums:
                # A line break can't occur in a word, so these rows join no word and no two documents share one.
                yield piece(batch, np.arange(len(sums)), [b"\n%d" % x for x in batch.column(0).to_pylist()], np.zeros(len(sums)), *np.array(sums).T)

    keyed, key = with_row_key(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    pieces = keyed.select(F.xxhash64(*key).alias("row"), "doc_id", "text").mapInArrow(parts, PARTS_DDL)
    cells = [(i, j, float(x)) for i, line in enumerate(model.likely) for j, x in enumerate(line)]
    table = F.broadcast(spark.createDataFrame(cells, "before int, class int, likely double"))  # classes squared: the vocabulary to the power of two thirds
    joined = pieces.join(model.words.withColumnRenamed("n", "c"), "word", "left").join(table, ["before", "class"], "left")
    whole = F.substring("word", 1, 1) == F.lit(b"\n")
    rare = F.when(F.col("c").isNull(), float(np.log10(model.unseen))).otherwise(F.col("likely") + F.log10("c") + known_share)
    count = lambda x, y: F.sum(F.when(whole, x).otherwise(y))
    tokens = count(F.col("n"), F.lit(0))
    return joined.groupBy("row", "doc_id").agg(
        tokens.alias("n_tokens"),
        count(F.col("known"), F.when(F.col("c").isNull(), 0).otherwise(F.col("n"))).alias("n_known"),
        (count(F.col("base"), F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 1.0)) - tokens * F.log10(F.lit(float(model.total + model.distinct + 1)))).alias("base_score"),
        count(F.col("score"), F.col("n") * rare).alias("score"),
    ).drop("row")


def held_out(doc_id: Column, folds: int = 7, fold: int = 2) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on six sevenths of the documents, by a checksum of doc_id, and score all of them.

    Each row gives one row, repeated rows and null ids included; rows with a null doc_id don't train.
    Null texts count as empty: one end token. Other columns are ignored.
    """
    training = docs.where(~held_out(F.col("doc_id"))).select(F.col("text").cast("string"))
    model = fit(training, saved(count_words(training), "word-counts"))
    return score(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(True)).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with a class-based bigram model trained on six sevenths of them."""
    return score_documents(documents(spark, sf_dir))
