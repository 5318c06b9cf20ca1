"""Company-year panel steps on small made-up companies, deals and appointments."""

from __future__ import annotations

from pyspark.sql import functions as F

from dealrank.operators import cleaning, panel


def test_company_master_keeps_first_row(spark):
    df = spark.createDataFrame(
        [(3, "1", "late"), (1, "1", "first"), (2, "2", "other"), (4, None, "no id")],
        "row_no long, orgnr string, company_name string",
    )
    got = {r.orgnr: r.company_name for r in cleaning.company_master(df).collect()}
    assert got == {"1": "first", "2": "other"}


def test_unpivot_keeps_every_header_year(spark):
    df = spark.createDataFrame(
        [("1", 10.0, None, 1.0, 2.0)], "orgnr string, revenue_2014 double, revenue_2015 double, cogs_2014 double, cogs_2015 double"
    )
    rows = panel.unpivot_metrics(df).orderBy("year").collect()
    assert [(r.year, r.revenue, r.cogs) for r in rows] == [(2014, 10.0, 1.0), (2015, None, 2.0)]
    assert rows[0].payroll is None


def test_growth_uses_previous_year_only(spark):
    df = spark.createDataFrame(
        [("1", 2014, 10.0), ("1", 2015, 15.0), ("1", 2017, 30.0), ("2", 2014, -10.0), ("2", 2015, -5.0)],
        "orgnr string, year int, revenue double",
    )
    out = panel.yoy_growth(df, metrics=("revenue",))
    got = {(r.orgnr, r.year): r.revenue_yoy for r in out.collect()}
    assert got == {("1", 2014): 0.0, ("1", 2015): 50.0, ("1", 2017): 0.0, ("2", 2014): 0.0, ("2", 2015): -50.0}


def test_events_per_year_and_lag(spark):
    events = spark.createDataFrame(
        [("1", 2019), ("1", 2019), ("1", 2020), (None, 2019), ("2", None)], "orgnr string, appointed_year int"
    )
    counts = panel.events_per_year(events)
    assert {(r.orgnr, r.appointed_year): r.n_changes for r in counts.collect()} == {("1", 2019): 2, ("1", 2020): 1}
    base = spark.createDataFrame([("1", 2020), ("1", 2021), ("1", 2022), ("3", 2020)], "orgnr string, year int")
    lagged = panel.attach_lagged_counts(base, counts)
    got = {(r.orgnr, r.year): r.board_changes_last_year for r in lagged.collect()}
    assert got == {("1", 2020): 2, ("1", 2021): 1, ("1", 2022): 0, ("3", 2020): 0}


def test_pre_event_rows_and_label(spark):
    rows = spark.createDataFrame([("1", y) for y in range(2014, 2019)] + [("2", 2014)], "orgnr string, year int")
    events = spark.createDataFrame([("1", 2017)], "orgnr string, deal_year int")
    kept = panel.next_year_label(panel.pre_event_panel(rows, events))
    got = {(r.orgnr, r.year): r.label for r in kept.collect()}
    assert got == {("1", 2014): 0, ("1", 2015): 0, ("1", 2016): 1, ("2", 2014): 0}
    assert kept.where(F.col("year") >= F.col("deal_year")).count() == 0


def test_union_by_name_aligns_and_casts(spark):
    a = spark.createDataFrame([("x", 1)], "target string, value int")
    b = spark.createDataFrame([("y", "n/a", "extra")], "target string, value string, note string")
    rows = sorted(tuple(r) for r in cleaning.union_by_name([a, b, a]).collect())
    assert rows == [("x", "1", None), ("x", "1", None), ("y", "n/a", "extra")]
