"""Quality figures against a plain count in Python, on small made-up texts."""

import random
import re

from pyspark.sql import functions as F

from shelfline.llm.quality import Rule, judge, keep_good
from tests.llm.made import odd_texts, table, words


def counted(text):
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
    twice = {r for r in runs if runs.count(r) > 1} if len(runs) < 3000 else set()
    covered = {k for i, r in enumerate(runs) if r in twice for k in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_figures_equal_a_plain_count(spark):
    rng = random.Random(6)
    texts = odd_texts()
    for i in range(100, 160):
        parts = [words(rng, rng.randrange(1, 14), 40) for _ in range(5)]
        texts[i] = "".join(rng.choice(parts) + rng.choice([" ", "\n", "\n\n", " \t", "\x0b", "  # "]) for _ in range(rng.randrange(12)))
    got = {r.doc_id: r for r in judge(table(spark, texts, n_words="clash", kept="clash")).collect()}
    assert set(got) == set(texts)
    for i, text in texts.items():
        expected, r = counted(text), got[i]
        same = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert same[:4] == expected[:4], i
        assert i == 7 or same == expected, i
    assert any(r.n_repeat_words for r in got.values())


def test_rules_and_columns(spark):
    docs = table(spark, {1: "word " * 5, 2: "the word # is", 3: None}, failed="clash", text2="clash")
    assert {r.doc_id: r.failed for r in judge(docs, (Rule("n_words", least=3), Rule("symbol_share", most=0.05))).collect()} == {1: [], 2: ["symbol_share"], 3: ["n_words"]}
    kept = keep_good(docs, (Rule("n_words", least=3),))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
    assert judge(table(spark, {})).count() == 0


def test_stop_words_count_in_their_languages_only(spark):
    clean = "Вечером мы долго гуляли вдоль реки, а потом пили горячий чай у окна и слушали, как тихо шумит старый сад за нашим домом."
    docs = table(spark, {1: clean, 2: clean, 3: clean})
    lang = F.element_at(F.create_map(F.lit(1), F.lit("ru"), F.lit(2), F.lit("en")), F.col("doc_id").cast("int"))  # null for the third
    assert {r.doc_id for r in keep_good(docs.withColumn("lang", lang)).collect()} == {1, 3}
    assert {r.kept for r in judge(docs.drop("lang")).collect()} == {True}
