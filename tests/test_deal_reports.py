"""Deal reports on small made-up tables whose results can be counted by hand."""

from __future__ import annotations

import datetime

from dealrank.operators import deal_reports

DEALS = "src_file string, src_row int, target_company string, announced_date string, completed_date string, acquirer string, deal_value_mnok double, stake string"
INBOX = "src_file string, src_row int, target_company string, announced_date string, acquirer string, deal_value_nokm string, comment string"


def test_merged_deal_list_marks_later_listings(spark):
    deals = spark.createDataFrame(
        [
            ("a", 2, " Alfa AS ", "2020-01-02", None, "Buyer", 5.0, "100%"),
            ("b", 2, "ALFA as", "2020-01-02", None, " buyer", None, None),
            ("b", 3, "Beta", "2020-01-02", None, None, 1.0, None),
            ("b", 4, None, "2020-01-02", None, "Buyer", 1.0, None),
            ("b", 5, None, "2020-01-02", None, "Buyer", 1.0, None),
            ("b", 6, "Gamma", None, None, "Buyer", 1.0, None),
            ("b", 7, "Gamma", None, None, "Buyer", 1.0, None),
        ],
        DEALS,
    )
    inbox = spark.createDataFrame(
        [
            ("0", 2, "beta", "2020-01-02", None, "607.9", "x"),
            ("0", 3, "Delta", "2020-01-02", None, "n/a", None),
            ("0", 4, "Alfa AS", "2020-01-03", "Buyer", "NaN", None),
        ],
        INBOX,
    )
    rows = {(r.source, r.src_file, r.src_row): r for r in deal_reports.merged_deal_list(deals, inbox).collect()}
    assert len(rows) == 10
    assert {k for k, r in rows.items() if r.is_repeat} == {("deals", "b", 2), ("inbox", "0", 2)}
    assert rows["deals", "a", 2].target_company == "Alfa AS"
    assert [rows["inbox", "0", n].deal_value_mnok for n in (2, 3, 4)] == [607.9, None, None]
    assert rows["inbox", "0", 2].comment == "x" and rows["deals", "a", 2].stake == "100%"
    assert rows["deals", "a", 2].description is None


def test_merged_deal_list_of_empty_tables(spark):
    assert deal_reports.merged_deal_list(spark.createDataFrame([], DEALS), spark.createDataFrame([], "src_file string, src_row int")).isEmpty()


def test_industry_deal_report(spark):
    day = datetime.date(2020, 5, 1)
    master = spark.createDataFrame([("1", "62.010"), ("2", " 62"), ("3", "x1"), ("4", None), ("5", "62")], "orgnr string, nace string")
    matched = [("1", "a", 2), ("1", "b", 2), ("2", "a", 3), ("2", "a", 4), ("3", "a", 5)]
    matched = spark.createDataFrame([(o, f, r, day, 2020) for o, f, r in matched], "orgnr string, src_file string, src_row int, deal_date date, deal_year int")
    deals = [("a", 2, "P", 10.0), ("b", 2, "P", 99.0), ("a", 3, "Q", 20.0), ("a", 4, None, float("inf")), ("a", 5, None, None)]
    deals = spark.createDataFrame(deals, "src_file string, src_row int, acquirer string, deal_value_mnok double")
    rows = {r.industry: tuple(r)[1:] for r in deal_reports.industry_deal_report(master, matched, deals).collect()}
    assert rows == {
        "62": (2020, 3, 2, 2 / 3, 3, 30.0, 15.0, "P"),
        None: (2020, 2, 1, 0.5, 1, None, None, None),
    }


def test_match_quality_report(spark):
    dated = spark.createDataFrame([("a", n) for n in range(1, 6)], "src_file string, src_row int")
    matched = spark.createDataFrame([("a", 1, "x", 90.0), ("a", 2, "y", 100.0), ("a", 3, "z", 95.5), ("a", 5, "v", 100.0)], "src_file string, src_row int, orgnr string, score double")
    reviews = [
        (1, "a", 1, "w", 1),
        (2, "a", 1, "x", 2),
        (3, "a", 2, "y", 5),
        (4, "a", 2, None, 5),
        (5, "a", 3, "z", 1),
        (6, "a", 4, "u", 1),
        (7, "gone", 1, "u", 1),
    ]
    reviews = spark.createDataFrame(reviews, "review_id long, src_file string, src_row int, orgnr string, reviewed_at long")
    rows = {r.cutoff: tuple(r)[1:] for r in deal_reports.match_quality_report(dated, matched, reviews).collect()}
    assert list(rows) == list(range(90, 101))
    assert rows[90] == (4, 3, 3, 2, 2 / 3, 2 / 3)
    assert rows[91] == rows[95] == (4, 3, 2, 1, 0.5, 1 / 3)
    assert rows[96] == rows[100] == (4, 3, 1, 0, 0.0, 0.0)
    empty = deal_reports.match_quality_report(dated.limit(0), matched, reviews.limit(0)).collect()
    assert len(empty) == 11 and tuple(empty[0]) == (90, 0, 0, 0, 0, 0.0, 0.0)


def test_deal_label_trace_names_the_step(spark):
    day = datetime.date
    deals = spark.createDataFrame(
        [
            ("a", 1, "Alfa", day(2020, 5, 1)),
            ("a", 2, "Alfa AS", day(2020, 5, 1)),
            ("a", 3, "Alfa", day(2018, 5, 1)),
            ("a", 4, "Alfa", None),
            ("a", 5, None, day(2020, 5, 1)),
            ("a", 6, " - ", day(2020, 5, 1)),
            ("a", 7, "Twins", day(2020, 5, 1)),
            ("a", 8, "Nobody", day(2020, 5, 1)),
            ("a", 9, "Beta", day(2014, 5, 1)),
        ],
        "src_file string, src_row int, target_company string, deal_date date",
    ).selectExpr("*", "year(deal_date) AS deal_year")
    matches = spark.createDataFrame(
        [("Alfa", "1", "Alfa", 100.0, False), ("Alfa AS", "1", "Alfa", 95.0, False), ("Beta", "2", "Beta", 100.0, False), ("Twins", None, "Twins", 100.0, True)],
        "target_company string, orgnr string, company_name string, score double, ambiguous boolean",
    )
    rows = {r.src_row: tuple(r)[2:] for r in deal_reports.deal_label_trace(deals, matches, list(range(2014, 2025))).collect()}
    assert rows == {
        1: ("labelled", 2020, "1", 2019),
        2: ("repeat", 2020, "1", None),
        3: ("not_first", 2018, "1", None),
        4: ("undated", None, None, None),
        5: ("empty_key", 2020, None, None),
        6: ("empty_key", 2020, None, None),
        7: ("ambiguous", 2020, None, None),
        8: ("no_match", 2020, None, None),
        9: ("no_year", 2014, "2", None),
    }
