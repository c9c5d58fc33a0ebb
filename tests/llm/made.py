"""Small made-up tables for the corpus operators' tests; no text here is real."""

from __future__ import annotations

import random

DOCS_DDL = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, count: int, vocabulary: int = 3000) -> str:
    return " ".join(f"w{int(vocabulary * rng.random() ** 2)}" for _ in range(count))


def table(spark, texts: dict[int, str | None], **extra):
    """A documents table with these texts by doc_id; ``extra`` adds constant string columns."""
    rows = [(i, t, "en", f"src{i % 3}", None if t is None else len(t), *extra.values()) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS_DDL + "".join(f", `{name}` string" for name in extra))


def odd_texts(seed: int = 1) -> dict[int, str | None]:
    """Null, empty, blank, tiny, repeated and very long texts, with unusual white space and letters."""
    rng = random.Random(seed)
    same = words(rng, 120)
    return {
        0: None, 1: "", 2: " \n\t ", 3: "one", 4: same, 5: same, 6: "Éá ÀB c\x1cd\x0be  f's #*$", 7: words(rng, 30_000),
        8: "x" * 200_000, 9: "<|endoftext|> a<|endoftext|>b", 10: words(rng, 9), 11: same.upper(), 12: "same " * 700,
    } | {i: words(rng, rng.randrange(1, 400)) for i in range(20, 60)}
