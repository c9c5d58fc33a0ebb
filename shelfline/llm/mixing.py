"""Soft-membership mixing: how often to take each document so that a corpus meets target weights.

A classifier learned from labelled documents gives every document a probability for each domain. The
rates, one for each document and never negative, then minimize the squared distance between the expected tokens of
each domain and its target. Projected gradient descent finds them: each step needs only the
domains' totals, a few numbers from one aggregation over a narrow table.

Everything runs as DataFrame expressions, without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import WHITE_SPACE, documents, let, saved, with_row_key, without_rows

DOMAINS = ("good", "poor", "toxic")

#: Share of tokens that each domain should have.
WEIGHTS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


@dataclass
class Classifier:
    """Naive Bayes over the presence of ``features``: a bias for each domain and a weight for each feature in it."""

    features: list[str]
    bias: list[float]
    weights: list[list[float]]


def features(text: Column) -> Column:
    """The different lower-case words of a text, and how many capitals, symbols and repeated words it has.

    The latter three are logarithmic steps, named by a leading space, which no word has.
    """
    plain = F.coalesce(text.cast("string"), F.lit(""))

    def step(name: str, part: Column, whole: Column) -> Column:
        return F.concat(F.lit(f" {name} "), F.floor(F.log2(part * 100 / F.greatest(whole, F.lit(1)) + 1)).cast("string"))

    def named(words: Column) -> Column:
        return let(F.array_distinct(words), lambda x: F.concat(x, F.array(
            step("capitals", F.length(F.regexp_replace(plain, r"[^\p{Lu}]+", "")), F.length(plain)),
            step("symbols", F.length(plain) - F.length(F.translate(plain, "#*$%&|<>!", "")), F.length(plain)),
            step("repeats", F.size(words) - F.size(x), F.size(words)),
        )))

    return let(words_of(F.lower(plain)), named)


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def train(labelled: DataFrame, domains: tuple[str, ...] = DOMAINS, most_features: int = 300) -> Classifier:
    """Learn from rows with a text and a domain. The features that tell most about a domain are kept.

    A feature counts where it occurs in a domain's texts more often than chance allows, by five standard
    deviations; of those the ``most_features`` strongest stay.
    """
    found = saved(labelled.where(F.col("domain").isin(*domains)).select("domain", features(F.col("text")).alias("features")), "mixing-sample")
    sizes = {r.domain: r["count"] for r in found.groupBy("domain").count().collect()}
    total = sum(sizes.values())
    if not total:
        return Classifier([], [0.0] * len(domains), [[] for _ in domains])
    seen = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
    counts = found.select("domain", F.explode("features").alias("feature")).groupBy("feature").agg(*seen)
    every = sum((F.col(f"n{i}") for i in range(len(domains))), F.lit(0))

    def surprise(i: int, d: str) -> Column:
        share = sizes.get(d, 0) / total
        return (F.col(f"n{i}") - every * share) / F.sqrt(every * max(share * (1 - share), 1e-9))

    rated = counts.withColumn("surprise", F.greatest(*[surprise(i, d) for i, d in enumerate(domains)], F.lit(0.0)))
    rows = rated.where("surprise > 5").orderBy(F.desc("surprise"), "feature").limit(most_features).collect()
    bias, weights = [], []
    for i, d in enumerate(domains):
        size = sizes.get(d, 0)
        chance = [(r[f"n{i}"] + 0.1) / (size + 0.2) for r in rows]
        weights.append([log(p / (1 - p)) for p in chance])
        bias.append(log((size + 0.1) / total) + sum(log(1 - p) for p in chance))
    return Classifier([r.feature for r in rows], bias, weights)


def posteriors(text: Column, model: Classifier) -> Column:
    """The probability of each domain, as an array that sums to one."""
    if not model.features:
        peak = max(model.bias)
        parts = [2.718281828459045 ** (b - peak) for b in model.bias]
        return F.array(*[F.lit(p / sum(parts)) for p in parts])
    known = F.array(*[F.lit(x) for x in model.features])
    weights = [F.array(*[F.lit(w) for w in row]) for row in model.weights]

    def scores(places: Column) -> Column:
        def score(bias: float, weight: Column) -> Column:
            return F.aggregate(places, F.lit(bias), lambda total, at: total + F.get(weight, at))

        return F.array(*map(score, model.bias, weights))

    def softmax(x: Column) -> Column:
        return let(F.transform(x, lambda s: F.exp(s - F.array_max(x))), lambda e: F.transform(e, lambda p: p / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))

    places = F.transform(F.array_intersect(features(text), known), lambda x: (F.array_position(known, x) - 1).cast("int"))
    return let(let(places, scores), softmax)


def fit_rates(members: DataFrame, targets: list[float], most: float | None = None, steps: int = 60, near: float = 0.001) -> Column:
    """An expression for each row's rate, from ``members`` with tokens and chances (an array over the domains).

    Starts from a rate of one. Each step moves a row by its chances times the domains' relative errors and
    then back to between zero and ``most``. Ends when no domain's error changes by more than ``near`` of all tokens.
    """
    count = len(targets)
    chance = [F.col("chances")[i] for i in range(count)]
    sums = _totals(members, F.lit(1.0), chance)
    scale = [max(x, 1e-9 * (sum(sums) or 1)) for x in sums]
    moves: list[list[float]] = []
    totals = sums

    def rate() -> Column:
        if not moves:
            return F.lit(1.0)
        path = F.array(*[F.array(*[F.lit(float(x)) for x in move]) for move in moves])

        def moved(r: Column, move: Column) -> Column:
            step = F.greatest(r - sum((c * move[i] for i, c in enumerate(chance)), F.lit(0.0)), F.lit(0.0))
            return F.least(step, F.lit(float(most))) if most is not None else step

        return F.aggregate(path, F.lit(1.0), moved)

    for _ in range(steps):
        moves.append([(now - want) / s for now, want, s in zip(totals, targets, scale, strict=True)])
        before = totals
        totals = _totals(members, rate(), chance)
        if max(abs(a - b) for a, b in zip(totals, before, strict=True)) <= near * sum(sums):
            break
    return rate()


def _totals(members: DataFrame, rate: Column, chance: list[Column]) -> list[float]:
    rated = members.select("tokens", "chances", rate.alias("rate"))
    return list(rated.agg(*[F.coalesce(F.sum(F.col("tokens") * c * F.col("rate")), F.lit(0.0)) for c in chance]).first())


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> DataFrame:
    """The texts and domains of about ``most`` labelled documents, drawn by a hash of doc_id."""
    share = min(1.0, most / max(1, labels.count()))
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).select(F.col("doc_id").alias("labelled"), domain.alias("domain"))
    return docs.select("doc_id", "text").join(drawn, F.col("doc_id") == F.col("labelled")).select("text", "domain")


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS, most: float | None = None, whole: str | None = None, key: list[str] | None = None) -> DataFrame:
    """How often to take each row of ``docs`` so that its tokens (words) meet ``weights``.

    Returns doc_id, tokens, a chance for each domain, rate, and copies: the rate rounded up or down by a hash
    of doc_id so that the expected count equals it. The total stays that of ``docs``, unless the
    domain ``whole`` has more than its weight: its target is never below what is there. Null and blank texts have no
    tokens and get the rate of their chances; without labels every domain is as likely for each row.
    Columns named in ``key`` are kept.
    """
    model = train(labelled_sample(docs, labels), tuple(weights))
    text = F.col("text").cast("string")
    members = docs.select(
        *(key or []), F.col("doc_id").cast("long"), F.size(words_of(F.coalesce(text, F.lit("")))).cast("long").alias("tokens"), posteriors(text, model).alias("chances"),
    )
    members = saved(members, "mixing-members")
    total = members.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    targets = {name: w / sum(weights.values()) * total for name, w in weights.items()}
    if whole in targets:
        present = _totals(members, F.lit(1.0), [F.col("chances")[list(weights).index(whole)]])[0]
        targets[whole] = max(targets[whole], present)
    rate = fit_rates(members, list(targets.values()), most)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / float(1 << 20)
    chances = [F.col("chances")[i].alias(name) for i, name in enumerate(weights)]
    rated = members.select(*(key or []), "doc_id", "tokens", "chances", rate.alias("rate"))
    return rated.select(*(key or []), "doc_id", "tokens", *chances, "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))


def mix(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS) -> DataFrame:
    """The rows of ``docs`` to keep for ``weights``: each at most once, with all columns.

    Good text is never thinned out to meet its weight. Each row is judged by itself, also where its doc_id is null or
    repeated.
    """
    rows, key = with_row_key(docs)
    gone = mixing_rates(rows, labels, weights, most=1.0, whole="good", key=key).where("copies = 0")
    return without_rows(rows, gone, key)


def mix_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates that bring all documents to the target weights of good, poor and toxic text."""
    return mixing_rates(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))
