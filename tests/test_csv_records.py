"""Quoted CSV files read in parallel, against Python's own reader."""

from __future__ import annotations

import csv

import pytest

from dealrank.sources.csv_records import read_csv_columns

#: Invented entities with every sign that a CSV file must quote, and words that must stay text.
ROWS = [
    ("001", "Fjord AS", "plain"), ("002", 'Say "hi"', "a,b"), ("003", "two\nlines", 'x\n"y"\n\nz'), ("", "NA", ""), ("005", "", "null"),
    ("006", "  padded ", "\\"), ("007", "back\\slash\\", '"'), ("008", "æøå", "\n\n"), ("009", "null", ",,,"), ("010", "#note", "'"),
]


@pytest.fixture
def small_parts(spark):
    """Reads files in parts of the given size while a test runs."""
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    kept = {k: spark.conf.get(k, None) for k in keys}
    yield lambda size: [spark.conf.set(k, v) for k, v in zip(keys, (str(size), "1", "1"))]
    for key, value in kept.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_equal_for_any_part_size(spark, tmp_path, small_parts, end):
    path, rows = tmp_path / "registry.csv", ROWS * 5
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=end).writerows([(" Orgnr", "purpose", "Name"), *((a, c, b) for a, b, c in rows)])
    want = [(i, a or None, b or None) for i, (a, b, _) in enumerate(rows)]
    for size in (7, 64, 1000, 1 << 20):
        small_parts(size)
        assert sorted(tuple(r) for r in read_csv_columns(spark, str(path), ["orgnr", "name"]).collect()) == want


def test_missing_columns_and_no_rows(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text("orgnr,name\n")
    assert read_csv_columns(spark, str(path), ["name"]).count() == 0
    with pytest.raises(ValueError, match="available columns"):
        read_csv_columns(spark, str(path), ["town"])
