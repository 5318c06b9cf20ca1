"""The training-table build writes the table and a one-row report."""

from __future__ import annotations

from pyspark.sql import functions as F

from dealrank.plans import preparation
from dealrank.session import output_path
from dealrank.sources.tables import COMPANIES, read_table


def test_build_writes_table_and_report(spark, odd_dir):
    table = preparation.build_training_set(spark, odd_dir)
    assert table.count() == table.select("orgnr", "year").distinct().count()
    report = spark.read.parquet(output_path(spark, "reports", "training_set")).collect()
    assert len(report) == 1
    row = report[0]
    companies = read_table(spark, odd_dir, COMPANIES).where(F.col("orgnr").isNotNull())
    assert row.company_rows_removed == companies.count() - companies.select("orgnr").distinct().count()
    assert row.company_years_removed == row.company_rows_removed * 11
    assert row.dated_deals >= row.matched_deals >= 0


def test_training_set_without_deals_or_board_rows(spark, sf_small):
    from dealrank.sources.tables import BOARD_CHANGES, DEALS

    companies = read_table(spark, sf_small, COMPANIES)
    deals = preparation.dated_deals(spark, sf_small).limit(0)
    board = preparation.board_changes(spark, sf_small).limit(0)
    table = preparation.training_set(companies, deals, board)
    rows = table.collect()
    n_companies = preparation.master(spark, sf_small).count()
    assert len(rows) == n_companies * 11
    assert all(r.label == 0 and r.board_changes_last_year == 0 for r in rows)
    assert read_table(spark, sf_small, DEALS).count() > 0 and read_table(spark, sf_small, BOARD_CHANGES).count() > 0
