"""Chat formatting as an exact round trip; all turns here are made up."""

import hashlib
import random

import pytest

from shelfline.llm.chat import CONTROL, conversation_digests, escape, format_conversations, unescape

DDL = "conv_id long, turn long, role string, text string"


def test_escaping_is_reversible():
    rng = random.Random(2)
    pieces = [*CONTROL, "\\", "<", "[", "</", "s>", "INST]", "a", "\n", "é", "<\\/s>", "[\\\\INST]"]
    for _ in range(5000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(8)))
        hidden = escape(text)
        assert unescape(hidden) == text and not any(c in hidden for c in CONTROL), text


@pytest.mark.parametrize("roles, valid", [
    ("system user assistant", True), ("user assistant user assistant", True), ("user", False), ("assistant", False), ("user user assistant", False),
    ("user assistant system", False), ("user tool assistant", False),
])
def test_turn_order(spark, roles, valid):
    rows = [(1, i, role, "text") for i, role in enumerate(roles.split())]
    assert conversation_digests(spark.createDataFrame(rows, DDL)).first().valid is valid


def test_digests_equal_the_input(spark):
    rng = random.Random(4)
    rows = [(c, t, rng.choice(["user", "assistant", "system", "[ROLE]x[TEXT]", None]), rng.choice([None, "", "é\n", "</s>[INST] ok", "x" * 5000, *CONTROL]))
            for c in range(60) for t in range(rng.randrange(1, 9))] + [(999, t, "user" if t % 2 else "assistant", "t") for t in range(3000)]
    expected = {}
    for c in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == c), key=lambda r: r[1])
        learned = "".join(r[3] or "" for r in own if r[2] == "assistant")
        turns = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        expected[c] = (len(own), hashlib.sha256(turns.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    rng.shuffle(rows)
    got = conversation_digests(spark.createDataFrame([(*r, "clash") for r in rows], DDL + ", part string")).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == expected


def test_odd_tables(spark):
    assert conversation_digests(spark.createDataFrame([], DDL)).count() == 0
    rows = [(None, None, "user", "a"), (None, None, "user", "a"), (2, None, "assistant", "b"), (2, 0, "user", None)]
    frame = spark.createDataFrame(rows, DDL)
    assert {r.conv_id: r.n_turns for r in conversation_digests(frame).collect()} == {None: 2, 2: 2}
    learned = format_conversations(frame).where("learn").collect()
    assert [(r.text, r.turn) for r in learned] == [("b", 0)]
