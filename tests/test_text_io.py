"""Delimited text in and out: headers, null tokens, routing, strict and lenient loading, round trips."""

from __future__ import annotations

import glob
import os

import pytest
from shelfline.plans.files import load_catalog_file, load_product_files


def _files(path: str) -> list[str]:
    return sorted(glob.glob(os.path.join(path, "part-*")))


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_headers_blanks_and_extra_fields(spark, scratch):
    path = f"{scratch}/in/products.csv"
    _write(path, "ProductId, ProductName, ProductTypeId, Price\n1, chair, 1, 100\n\n   \n"
                 "ProductId, ProductName, ProductTypeId, Price\n2, table , 1, 200, extra\n")
    rows = sorted(tuple(r)[:4] for r in load_catalog_file(spark, f"{scratch}/in").collect())
    assert rows == [(1, "chair", 1, 100), (2, "table", 1, 200)]


@pytest.mark.parametrize("bad", ["3, lamp, 2", "4, shelf, 2, abc"])
def test_strict_load_fails_and_lenient_nulls(spark, scratch, bad):
    path = f"{scratch}/bad/products.csv"
    _write(path, f"1, chair, 1, 100\n{bad}\n")
    with pytest.raises(Exception):
        load_catalog_file(spark, f"{scratch}/bad").collect()
    lenient = sorted(tuple(r)[:4] for r in load_catalog_file(spark, f"{scratch}/bad", strict=False).collect())
    assert lenient[0] == (1, "chair", 1, 100) and lenient[1][3] is None


def test_product_files_keep_lineage(spark, scratch):
    _write(f"{scratch}/land/products-20260101-00000.csv", "ProductId, ProductName, ProductTypeId, Price\n1, a, 1, 5\nbad line\n")
    _write(f"{scratch}/land/products-20260102-00000.csv", "2, b, 1, 6\n")
    got = sorted((r["product_id"], os.path.basename(r["source"])) for r in load_product_files(spark, f"{scratch}/land").collect())
    assert got == [(1, "products-20260101-00000.csv"), (2, "products-20260102-00000.csv")]
