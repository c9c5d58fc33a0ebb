"""A strict load returns every data line or nothing; a comma in a name can be repaired."""

from __future__ import annotations

import pytest

from shelfline.sources.product_lines import load_strict, quarantine_lines, repair_lines

HEADER = "ProductId, ProductName, ProductTypeId, Price"


def test_strict_load(spark):
    lines = spark.createDataFrame([(HEADER,), (" ",), ("1, lamp, 5, 20",), ("1, lamp, 5, 20",), ("2,,6,+7,more",)], "value string")
    assert sorted(map(tuple, load_strict(lines).collect())) == [(1, "lamp", 20), (1, "lamp", 20), (2, "", 7)]


@pytest.mark.parametrize("bad", ["3, lamp, five, 20", "3, lamp, 5", "x, lamp, 5, 20", "3, lamp, 5, 1.5"])
def test_one_malformed_line_fails_the_load(spark, bad):
    lines = spark.createDataFrame([("1, lamp, 5, 20",), (bad,)], "value string")
    with pytest.raises(Exception, match="malformed product line"):
        load_strict(lines).select("product_id").collect()
    with pytest.raises(Exception, match="malformed product line"):
        load_strict(lines).count()


def test_repair(spark):
    texts = ["1, lamp, tall, 5, 20", "2, a , b,, c , 6, 7", "3, lamp, 5, 20, extra", "4, lamp, tall, 5, n/a", "5, lamp, x, 5", "6, lamp, 5, 20"]
    lines = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(texts)], "line_id long, file_name string, line_no int, value string")
    got = repair_lines(quarantine_lines(lines)).select("product_id", "product_name", "product_type_id", "price").collect()
    assert sorted(map(tuple, got)) == [(1, "lamp, tall", 5, 20), (2, "a , b,, c", 6, 7)]
