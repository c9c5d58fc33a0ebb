"""Personal data against Python's regular expressions; all addresses and numbers here are made up for the tests."""

import hashlib
import random
import re

from shelfline.llm.personal_data import find_personal_data, personal_data
from tests.llm.made import DOCS_DDL, odd_texts, table, words

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def brute_force(text):
    text = text or ""  # without an at sign, the plain pattern would take minutes over a very long word
    return [(k, m.start(), m.end()) for k, p in FORMATS.items() if k != "email" or "@" in text for m in re.finditer(p, text) if holds(k, m.group())]


def some_text(rng):
    pieces = [
        "jo@example.org", "a.b@c", "x@y.z.w_q@r.st", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "010.0.0.255", "4111 1111 1111 1111", "4111111111111111",
        "4111-1111-1111-1112", "+1 (017) 555-7713", "+49.30.1234567", "+1 2", "12", "é", "word", "\n", "+", "@", "+1 555 010 9999 4111111111111111", ".", "-", " ",
    ]
    return "".join(rng.choice(pieces) + rng.choice(["", " ", ", ", "\U0001f600"]) for _ in range(rng.randrange(12)))


def test_known_formats_equal_regular_expressions(spark, scratch):
    rng = random.Random(8)
    texts = odd_texts() | {i: some_text(rng) for i in range(100, 900)}
    texts |= {1000: "1 " * 50_000 + "x", 1001: "a" * 20_000 + "@", 1002: "9" * 20_000, 1003: "jo@" + "a." * 50_000, 1004: "jo@example.org " * 5_000}
    table(spark, texts, kind="clash", row="clash").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in find_personal_data(spark, scratch).collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        spans = brute_force(text)
        assert [got[i][f"n_{k}"] for k in FORMATS] == [sum(s[0] == k for s in spans) for k in FORMATS], text[:200]
        assert got[i].base_sha256 == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()
        assert {f"{k}:{a}:{b}" for k, a, b in spans} <= set(got[i].spans.split(",")) | ({""} if not spans else set())


def test_unknown_formats_are_found_by_their_surroundings(spark):
    rng = random.Random(2)
    texts = {i: f"{words(rng, 30)} write to jo{i}@example.org today {words(rng, 20)}" for i in range(40)}
    texts |= {i: f"{words(rng, 30)} call me on +1 (555) 010-{1000 + i} now" for i in range(100, 140)}
    texts |= {200: "please write to kim(at)example.org. Thanks", 201: "write to zoë@exämple.org", 202: "or call me on 030 1234567", 203: "part number 030 7654321", 204: "see kim(at)example.org"}
    texts |= {i: f"order 55501{i} of jo{i}@example.org" for i in range(300, 330)}
    got = {r.doc_id: [(s["kind"], texts[r.doc_id][s["start"] : s["end"]]) for s in r.spans if not s["seed"]] for r in personal_data(table(spark, texts)).collect()}
    assert {i: found for i, found in got.items() if found} == {
        200: [(0, "kim(at)example.org")], 201: [(0, "zoë@exämple.org")], 202: [(3, "030 1234567")], 204: [(0, "kim(at)example.org")],
    }


def test_copies_prove_nothing(spark):
    texts = {i: "write to jo@example.org" for i in range(50)} | {60: "write to kim(at)example.org"}
    assert all(s["seed"] for r in personal_data(table(spark, texts)).collect() for s in r.spans)


def test_odd_rows(spark):
    rows = [(None, "jo@example.org", None, None, None)] * 3 + [(7, None, None, None, None), (7, "1.2.3.4", None, None, None), (7, "1.2.3.4", None, None, None)]
    got = sorted((r.doc_id or -1, len(r.spans)) for r in personal_data(spark.createDataFrame(rows, DOCS_DDL)).collect())
    assert got == [(-1, 1)] * 3 + [(7, 0), (7, 1), (7, 1)]
    assert personal_data(spark.createDataFrame([], DOCS_DDL)).count() == 0
