"""Personal data in texts: known formats first, then what stands where such data stands.

Patterns for e-mail addresses, IP addresses, card and phone numbers find the seeds. What surrounds them gives
lexical patterns: the word before, the two words before, the words on both sides. Patterns and the
identifiers they surround form a graph. A pattern counts as sure where, by the lower confidence bound, most of its
different identifiers are known to be of one kind; the unknown identifiers in a sure pattern then become known and speak for
further patterns. So an address written as ``jo(at)example.org`` is found once enough plain addresses follow the same words.

Texts are read once, for their identifiers and the words around them; all else works on those narrow rows. Everything
runs as DataFrame expressions, without user functions. The regular expressions never give back what they matched, so
very long words and numbers cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfline.llm.common import documents, let, saved

#: Known kinds in the order of reports. A match starts where its run of characters does, or right behind the match before (\G).
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

#: What may be an identifier in an unknown format: a word with an at sign, also a spelled one, or six digits and more.
UNKNOWN = (
    r"(?<![^\x00-\x20,;:!?\"<>|])(?=[^\x00-\x20,;:!?\"<>|@(\[]*+(?:@|\(at\)|\[at\]))[^\x00-\x20,;:!?\"<>|]++"
    r"|(?<![0-9A-Za-z])[0-9](?:[ ().-]{0,2}[0-9]){5,}+"
)

#: A text can only hold a kind if it matches this.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]", "unknown": r"@|[(\[]at[)\]]|[0-9][ ().-]{0,2}[0-9][ ().-]{0,2}[0-9]"}

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NEAR = 80  # characters on either side in which the surrounding words are looked for


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match in ``text``: kind, its number, the characters since the match before, its value and the words around it."""

    def described(parts: Column) -> Column:
        def one(value: Column, i: Column) -> Column:
            before, after = F.get(parts["gaps"], i), F.get(parts["gaps"], i + 1)
            words = F.regexp_extract_all(F.lower(F.right(before, F.lit(NEAR))), F.lit(r"[^\x00-\x20]+"), F.lit(0))
            return F.struct(
                F.lit(kind).alias("kind"), i.alias("i"), F.length(before).alias("gap"), value.alias("value"),
                F.coalesce(F.try_element_at(words, F.lit(-2)), F.lit("")).alias("second"), F.coalesce(F.try_element_at(words, F.lit(-1)), F.lit("")).alias("first"),
                F.regexp_extract(F.lower(F.left(after, F.lit(NEAR))), r"[^\x00-\x20]+", 0).alias("next"),
            )

        return F.transform(parts["values"], one)

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))
    return F.when(text.rlike(HINTS[kind]), let(parts, described))


def _holds(kind: Column, value: Column) -> Column:
    """Whether a match is what its kind asks for, beyond its form."""
    digits = F.regexp_replace(value, "[^0-9]+", "")
    count = F.length(digits)
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z"))
        .when(kind == "card", count.between(13, 19) & F.when(count.between(13, 19), F.call_function("luhn_check", digits)).otherwise(False))
        .when(kind == "phone", count.between(9, 15)).otherwise(True)
    )


def identifiers(docs: DataFrame) -> DataFrame:
    """Seeds and possible identifiers of all texts, with their places: row, doc_id, kind, start, end, value, second, first, next.

    ``row`` numbers the rows of ``docs``. Each also gives one row with a null kind. Identifiers of kind ``unknown``
    never overlap seeds.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    every = F.flatten(F.array_compact(F.array(*[_matches(text, kind, pattern) for kind, pattern in (KINDS | {"unknown": UNKNOWN}).items()])))
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    found = saved(numbered.select("row", "doc_id", F.explode(F.concat(F.array(F.lit(None)), every)).alias("hit")).select("row", "doc_id", "hit.*"), "identifier-matches")
    so_far = Window.partitionBy("row", "kind").orderBy("i")
    end = F.sum(F.col("gap") + F.length("value")).over(so_far)
    placed = found.where("kind is not null").repartition("row").select("*", end.alias("whole_end")).withColumn("start", F.col("whole_end") - F.length("value"))
    value = F.when(F.col("kind") == "unknown", F.rtrim(F.col("value"), F.lit("."))).otherwise(F.col("value"))
    held = placed.where(_holds(F.col("kind"), F.col("value"))).withColumn("value", value).withColumn("end", F.col("start") + F.length("value"))
    seed = F.col("kind") != "unknown"
    in_order = Window.partitionBy("row").orderBy("start", ~seed)
    before = F.max(F.when(seed, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # Unknown identifiers don't overlap each other, so only the next row can be a seed that begins inside one.
    behind = F.lead(F.when(seed, F.col("start"))).over(in_order)
    free = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(behind >= F.col("end"), F.lit(True))
    columns = ["row", "doc_id", "kind", "start", "end", "value", "second", "first", "next"]
    kept = held.withColumn("free", free).where(seed | F.col("free")).select(*columns)
    without = found.where("kind is null").select("row", "doc_id", "kind", *[F.lit(None).cast("long").alias(x) for x in ("start", "end")], *columns[5:])
    return saved(kept.union(without), "identifiers")


def _lower_bound(part: Column, whole: Column, z: float) -> Column:
    """The least share that ``part`` of ``whole`` makes likely (Wilson's interval)."""
    share = part / whole
    spread = z * F.sqrt(share * (1 - share) / whole + z * z / (4 * whole * whole))
    return (share + z * z / (2 * whole) - spread) / (1 + z * z / whole)


def discovered(found: DataFrame, sure: float = 0.6, z: float = 1.96, rounds: int = 4) -> DataFrame:
    """Identifiers in unknown formats that sure patterns surround: value and kind.

    ``found`` is the result of ``identifiers``. A value counts once for each pattern, however often it is
    repeated, so copies of a text prove nothing. An identifier is as sure as the best pattern around it.
    """
    general = lambda name: F.regexp_replace(name, "[0-9]+", "9")
    patterns = F.array(
        F.when(F.col("first") != "", F.concat(F.lit("1 "), general("first"))),
        F.when(F.col("second") != "", F.concat_ws(" ", F.lit("2"), general("second"), general("first"))),
        F.when((F.col("first") != "") & (F.col("next") != ""), F.concat_ws(" ", F.lit("3"), general("first"), general("next"))),
    )
    around = found.where("kind is not null").select(F.lower("value").alias("value"), F.nullif("kind", F.lit("unknown")).alias("kind"), F.explode(F.array_compact(patterns)).alias("pattern"))
    edges = saved(around.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "identifier-patterns")
    seeds = edges.where("kind is not null").groupBy("value").agg(F.max("kind").alias("kind")).withColumn("trust", F.lit(1.0))
    links = edges.select("pattern", "value")
    known, count = seeds, -1
    learned = edges.select("value", "kind", F.lit(0.0).alias("trust")).limit(0)
    for _ in range(rounds):
        rated = links.join(known, "value", "left").groupBy("pattern").agg(
            F.count("*").alias("n"), *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("trust"))), F.lit(0.0)).alias(kind) for kind in KINDS])
        best = F.greatest(*[F.struct(F.col(kind).alias("total"), F.lit(kind).alias("kind")) for kind in KINDS])
        trusted = rated.select("pattern", best["kind"].alias("kind"), _lower_bound(best["total"], F.col("n"), z).alias("trust")).where(F.col("trust") >= sure)
        reached = links.join(trusted, "pattern").groupBy("value").agg(F.max(F.struct("trust", "kind")).alias("best")).select("value", "best.kind", "best.trust")
        learned = saved(reached.join(seeds, "value", "left_anti"), "identifiers-learned")
        before, count = count, learned.count()
        if count == before or not count:
            break
        known = seeds.union(learned)
    return learned.select("value", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """Where each row's ``text`` holds personal data: doc_id and spans, an array of (place of the kind in KINDS, start, end, seed).

    Places count characters from 0, without the end. Spans are in order of kind and start. A null or empty text has none.
    Each of several equal rows, and each row with a null doc_id, gives a row of its own. Columns beside doc_id and
    text are ignored.
    """
    found = identifiers(docs)
    new = discovered(found).select(F.col("value").alias("known"), F.col("kind").alias("new_kind"))
    open_ones = found.where("kind = 'unknown'").join(new, F.lower("value") == F.col("known")).withColumn("kind", F.col("new_kind"))
    seeds = found.where("kind is null or kind <> 'unknown'")
    every = seeds.select("row", "doc_id", "kind", "start", "end", F.lit(True).alias("seed")).union(
        open_ones.select("row", "doc_id", "kind", "start", "end", F.lit(False)))
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    span = F.when(F.col("kind").isNotNull(), F.struct(place.alias("kind"), "start", "end", "seed"))
    return every.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(span)).alias("spans")).select("doc_id", "spans")


def find_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts of each known format, a checksum of their places, and all places found."""
    names = F.array(*map(F.lit, KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    seeds = F.filter("spans", lambda s: s["seed"])

    def count(place: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["seed"] & (s["kind"] == place))).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return personal_data(documents(spark, sf_dir)).select("doc_id", *counts, F.sha2(listed(seeds), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
