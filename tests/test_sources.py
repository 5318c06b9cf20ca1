"""CSV exports read back by header name with fixed types; headers normalised and checked."""

from __future__ import annotations

import os
import tempfile

import pytest

from dealrank.operators import matching, training
from dealrank.plans import modeling
from dealrank.sources.csv_records import read_csv_columns
from dealrank.sources.tables import read_csv_typed, write_table


def _rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_training_table_csv_round_trip(spark, sf_small):
    table = modeling.training_table(spark, sf_small)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "training")
    write_table(table, path, fmt="csv")
    back = read_csv_typed(spark, path, training.TRAINING_SCHEMA)
    assert back.columns == table.columns
    assert _rows(back) == _rows(table)


def test_csv_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "registry.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Made-up registry rows; the quoted name spans a comma.
        fh.write(' Navn ,orgnr,other\n"ALFA, AS",123,x\nBETA AS,456,y\n')
    df = read_csv_columns(spark, path, ["orgnr", "navn"]).drop("position")
    assert sorted(tuple(r) for r in df.collect()) == [("123", "ALFA, AS"), ("456", "BETA AS")]
    with pytest.raises(ValueError):
        read_csv_columns(spark, path, ["missing"])


def test_header_helpers(spark):
    df = spark.createDataFrame([(1, 2, None)], "` Target Company ` int, Acquirer int, unnamed_3 string")
    norm = matching.normalize_headers(df)
    assert norm.columns == ["target company", "acquirer", "unnamed_3"]
    assert matching.drop_unnamed_columns(norm).columns == ["target company", "acquirer"]
    with pytest.raises(ValueError):
        matching.require_columns(norm, "target_company")
    clash = spark.createDataFrame([(1, 2)], "A int, `a ` int")
    with pytest.raises(ValueError):
        matching.normalize_headers(clash)
