"""Quality rules from a threshold table, compiled into one projection.

Every figure of a text is a Spark SQL expression, so a corpus is judged in one scan without a
shuffle or user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.common import WHITE_SPACE, documents, let

SYMBOLS = "#*$%&|<>"

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that was for it with be on are this der die das und ist nicht ein eine von den zu "
    "le la les des et un une est que qui dans pour el los las de y en es por con"
).split()


STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


class Rule(NamedTuple):
    """A text fails where ``figure`` is below ``least`` or above ``most``; with ``languages``, only texts in those."""

    figure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] = ()


#: Applied to every text. All figures but n_words are shares or means, so length alone decides little.
THRESHOLDS = (
    Rule("n_words", least=20),
    Rule("repeated_word_share", most=0.30),
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_share", most=0.02),
    Rule("capital_share", most=0.30),
    Rule("stop_word_share", least=0.02, languages=STOP_WORD_LANGUAGES),
    Rule("repeated_line_share", most=0.50),
)

#: The rules that every reader of the corpus relies on; a text that fails them is never kept.
BASE = {"n_words", "repeated_word_share"}


def _repeated_words(words: Column, window: int = 8) -> Column:
    """How many words lie in a run of ``window`` words that the text has more than once."""

    def starts(runs: Column) -> Column:
        placed = F.array_sort(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        same = lambda x, i, by: F.coalesce(F.get(x, i + by)["run"] == F.get(x, i)["run"], F.lit(False))
        return let(placed, lambda x: F.array_sort(F.transform(F.filter(x, lambda _, i: same(x, i, -1) | same(x, i, 1)), lambda run: run["i"])))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda start, i: F.least(F.lit(window), F.coalesce(F.get(at, i + 1) - start, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, x: total + x)

    def over(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(hashes) - window), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))
        return let(runs, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), 0).otherwise(let(starts(x), covered)))

    return F.when(F.size(words) < window, 0).otherwise(let(F.transform(words, lambda x: F.xxhash64(x)), over))


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "n_repeat_words", "n_stop_words", "n_capitals")

#: Each share or mean: its name, part and whole.
SHARES = (
    ("repeated_word_share", "n_repeat_words", "n_words"), ("mean_word_length", "word_chars", "n_words"), ("symbol_share", "n_symbols", "word_chars"),
    ("capital_share", "n_capitals", "word_chars"), ("stop_word_share", "n_stop_words", "n_words"), ("repeated_line_share", "n_dup_lines", "n_lines"),
)


def figures(text: Column) -> Column:
    """The counts of a text and the shares made from them, as one struct that reads the text once."""
    plain = F.coalesce(text.cast("string"), F.lit(""))

    def without(characters: str) -> Column:
        return F.length(F.translate(plain, characters, ""))

    def counted(words: Column) -> Column:
        lines = F.filter(F.split(plain, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
        counts = (
            F.size(words),
            without(WHITE_SPACE),
            F.length(plain) - without(SYMBOLS),
            let(F.transform(lines, lambda x: F.xxhash64(x)), lambda x: F.size(x) - F.size(F.array_distinct(x))),
            F.size(lines),
            _repeated_words(words),
            F.size(F.filter(words, lambda x: F.lower(x).isin(STOP_WORDS))),
            F.length(F.regexp_replace(plain, r"[^\p{Lu}]+", "")),
        )
        return F.struct(*[count.cast("long").alias(name) for name, count in zip(COUNTS, counts, strict=True)])

    def with_shares(counts: Column) -> Column:
        shares = [(counts[part] / F.greatest(counts[whole], F.lit(1))).alias(name) for name, part, whole in SHARES]
        return F.struct(*[counts[name].alias(name) for name in COUNTS], *shares)

    trimmed = F.btrim(plain, F.lit(WHITE_SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    return let(let(words, counted), with_shares)


def compiled(rules: tuple[Rule, ...], found: Column, language: Column) -> Column:
    """The names of the rules that a text's figures fail, as one array expression."""
    failed = []
    for rule in rules:
        bad = F.lit(False)
        bad = bad if rule.least is None else bad | (found[rule.figure] < rule.least)
        bad = bad if rule.most is None else bad | (found[rule.figure] > rule.most)
        if rule.languages:
            bad = bad & F.coalesce(F.lower(language).isin(*rule.languages), F.lit(False))
        failed.append(F.when(bad, F.lit(rule.figure)))
    return F.array_compact(F.array(*failed))


def _language(docs: DataFrame) -> Column:
    return F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")


def judge(docs: DataFrame, rules: tuple[Rule, ...] = THRESHOLDS) -> DataFrame:
    """doc_id, the figures of each text, failed (names of the rules it fails) and kept.

    A null text counts as empty and fails for its length. Every row is judged by itself, so repeated
    rows get equal verdicts. Rules for some languages hold where a column ``lang`` names one of them. Columns beside these
    are ignored.
    """

    def verdict(found: Column) -> Column:
        names = [*COUNTS, *(name for name, _, _ in SHARES)]
        return let(compiled(rules, found, _language(docs)), lambda failed: F.struct(*[found[x].alias(x) for x in names], failed.alias("failed"), (F.size(failed) == 0).alias("kept")))

    return docs.select("doc_id", F.inline(F.array(let(figures(F.col("text")), verdict))))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = THRESHOLDS) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text fails none of the rules."""
    return docs.where(let(figures(F.col("text")), lambda found: F.size(compiled(rules, found, _language(docs))) == 0))


def judge_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Figures and verdicts of all documents."""
    base = F.exists("failed", lambda x: x.isin(*BASE))
    return judge(documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base.alias("base_failed"), "kept", "failed",
    )
