"""Jobs over the raw tables of a data folder: cleaning, matching and the company-year panel.

Each job takes a session and the folder holding the named Parquet tables and
returns a lazy DataFrame.  ``build_training_set`` is the end-to-end job that
writes the training table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealrank.functions.text import legal_base_name, strip
from dealrank.operators import cleaning, deal_reports, matching, panel
from dealrank.session import output_path, run_path
from dealrank.sources.tables import (
    BOARD_CHANGES,
    COMPANIES,
    DEALS,
    REGISTRY,
    REVIEWED_LINKS,
    read_table,
    replace_table,
    write_and_reload,
)

log = logging.getLogger("dealrank")

FIRST_YEAR = 2014


# --- inputs ---------------------------------------------------------------------------------


def dated_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_table(spark, data_dir, DEALS))


def board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_board_changes(read_table(spark, data_dir, BOARD_CHANGES))


def master(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.company_master(matching.drop_unnamed_columns(read_table(spark, data_dir, COMPANIES)))


# --- cleaning -------------------------------------------------------------------------------


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated deals with parsed dates, deal date and year, and stripped targets."""
    return dated_deals(spark, data_dir)


def clean_board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board appointments with parsed dates and stripped names."""
    return board_changes(spark, data_dir)


def date_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing / parsed / failed counts for each dirty date column."""
    return cleaning.date_parse_audit(
        {
            "deals": (read_table(spark, data_dir, DEALS), ["announced_date", "completed_date"]),
            "board_changes": (read_table(spark, data_dir, BOARD_CHANGES), ["appointed_date", "resigned_date"]),
        }
    )


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, keyless rows, distinct keys and repeats of each source table."""
    return cleaning.duplicate_audit(
        {
            "companies": (read_table(spark, data_dir, COMPANIES), ["orgnr"]),
            "deals": (
                read_table(spark, data_dir, DEALS),
                ["target_company", "announced_date", "completed_date", "acquirer"],
            ),
            "board_changes": (read_table(spark, data_dir, BOARD_CHANGES), ["announcement_id"]),
            "registry": (read_table(spark, data_dir, REGISTRY), ["orgnr"]),
        }
    )


def preview_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five company rows in source order."""
    companies = read_table(spark, data_dir, COMPANIES).select("row_no", "orgnr", "company_name", "nace")
    return cleaning.preview(companies, 5)


def strip_legal_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names with trailing legal-form suffixes removed."""
    companies = read_table(spark, data_dir, COMPANIES)
    return companies.select("row_no", "company_name", legal_base_name("company_name").alias("base_name"))


# --- registry ---------------------------------------------------------------------------------


def registry_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.registry_name_keys(read_table(spark, data_dir, REGISTRY))


def registry_name_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.registry_name_index(read_table(spark, data_dir, REGISTRY))


def attach_registry_orgnr(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Deals with registry orgnrs, written as the new content of ``out`` (``enriched_deals`` in the work folder by default)."""
    enriched = matching.attach_registry_orgnr(read_table(spark, data_dir, DEALS), read_table(spark, data_dir, REGISTRY))
    return replace_table(enriched, out or output_path(spark, "enriched_deals"))


def registry_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deals and of distinct cleaned target names with a registry orgnr; names shared by entities."""
    return matching.registry_match_report(read_table(spark, data_dir, DEALS), read_table(spark, data_dir, REGISTRY))


# --- fuzzy matching ---------------------------------------------------------------------------


def fuzzy_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.fuzzy_name_keys(read_table(spark, data_dir, COMPANIES))


def shared_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.shared_company_keys(master(spark, data_dir))


def distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.distinct_targets(dated_deals(spark, data_dir))


def exact_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.exact_name_match(dated_deals(spark, data_dir), master(spark, data_dir))


def name_similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.name_similarity_join(dated_deals(spark, data_dir), master(spark, data_dir))


def fuzzy_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.fuzzy_best_match(dated_deals(spark, data_dir), master(spark, data_dir))


def approx_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """fuzzy_best_match through a cheaper, lossy blocking, for very large name sets."""
    return matching.approx_fuzzy_match(dated_deals(spark, data_dir), master(spark, data_dir))


ANY_CUTOFF = 80.0


def fuzzy_best_match_any_cutoff(spark: SparkSession, data_dir: str, cutoff: float = ANY_CUTOFF) -> DataFrame:
    """Best company per target at a lower similarity cutoff (default 80), partial scorers included."""
    return matching.approx_fuzzy_match(dated_deals(spark, data_dir), master(spark, data_dir), cutoff)


def _matched(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    deals = dated_deals(spark, data_dir)
    best = matching.fuzzy_best_match(deals, master(spark, data_dir))
    return deals, best, matching.company_deals(deals, best)


def company_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _matched(spark, data_dir)[2]


def unmatched_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    deals, best, _ = _matched(spark, data_dir)
    return matching.unmatched_targets(deals, best)


def match_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    deals, best, matched = _matched(spark, data_dir)
    return matching.match_rate_report(deals, best, matched)


def first_deal_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.first_deal_per_company(company_deals(spark, data_dir))


def earliest_deal_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.earliest_deal_per_company(company_deals(spark, data_dir))


def industry_deal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Targets, deal values and the busiest acquirer per industry and year."""
    matched = company_deals(spark, data_dir)
    return deal_reports.industry_deal_report(master(spark, data_dir), matched, read_table(spark, data_dir, DEALS))


def match_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the name match on reviewed deals, for score cutoffs from 90 to 100."""
    deals, _, matched = _matched(spark, data_dir)
    return deal_reports.match_quality_report(deals, matched, read_table(spark, data_dir, REVIEWED_LINKS))


def deal_label_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed deal with the training label it became, or the step at which it was lost."""
    companies = read_table(spark, data_dir, COMPANIES)
    deals = cleaning.parsed_transactions(read_table(spark, data_dir, DEALS))
    best = matching.fuzzy_best_match(deals.where(F.col("deal_date").isNotNull()), master(spark, data_dir))
    # Both the trace and the choice of each company's deal use the matches.
    best = write_and_reload(best, run_path(spark, "best_matches"))
    years = {year for _, year, _, _ in panel.metric_headers(companies.columns)}
    return deal_reports.deal_label_trace(deals, best, sorted(years))


# --- panel ------------------------------------------------------------------------------------


def metric_header_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.metric_header_catalog(spark, read_table(spark, data_dir, COMPANIES))


def unpivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.unpivot_metrics(master(spark, data_dir))


def board_changes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.events_per_year(board_changes(spark, data_dir))


def lagged_board_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    base = panel.unpivot_metrics(master(spark, data_dir)).select("orgnr", "year")
    counts = panel.events_per_year(board_changes(spark, data_dir))
    return panel.attach_lagged_counts(base, counts)


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    grown = panel.yoy_growth(panel.unpivot_metrics(master(spark, data_dir)))
    return grown.select("orgnr", "year", *[f"{m}_yoy" for m in panel.METRICS])


def profit_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.profit_margin(panel.unpivot_metrics(master(spark, data_dir))).select("orgnr", "year", "profit_margin")


def signed_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    logged = panel.signed_log_metrics(panel.unpivot_metrics(master(spark, data_dir)))
    return logged.select("orgnr", "year", *[f"{m}_slog" for m in panel.METRICS])


def _raw_panel(
    companies: DataFrame,
    deals: DataFrame,
    board: DataFrame,
    event_pick: str = "first",
    best: DataFrame | None = None,
) -> DataFrame:
    """Company-years before the chosen deal, with raw metrics, lagged board counts and the deal year.

    ``best`` are the best matches when already computed (``fuzzy_best_match``).
    """
    comp = cleaning.company_master(companies)
    if best is None:
        best = matching.fuzzy_best_match(deals, comp)
    matched = matching.company_deals(deals, best)
    pick = matching.first_deal_per_company if event_pick == "first" else matching.earliest_deal_per_company
    events = pick(matched).select("orgnr", "deal_year")
    base = panel.unpivot_metrics(comp)
    attrs = comp.select("orgnr", strip("company_name").alias("company_name"), strip("nace").alias("nace"))
    counts = panel.events_per_year(board)
    rows = panel.attach_lagged_counts(base.join(attrs, "orgnr"), counts)
    return panel.pre_event_panel(rows, events)


def company_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company-years with raw accounts, lagged board changes and the chosen deal, before the deal."""
    p = _raw_panel(read_table(spark, data_dir, COMPANIES), dated_deals(spark, data_dir), board_changes(spark, data_dir))
    return p.select(
        "orgnr", "company_name", "nace", "year", *panel.METRICS, "board_changes_last_year", "has_deal", "deal_year"
    )


def next_year_label(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _raw_panel(read_table(spark, data_dir, COMPANIES), dated_deals(spark, data_dir), board_changes(spark, data_dir))
    return panel.next_year_label(p).select("orgnr", "year", "label")


def companies_without_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched companies whose deal year is at or before the first account year, so they have no panel rows."""
    comp = master(spark, data_dir)
    deals = dated_deals(spark, data_dir)
    matched = matching.company_deals(deals, matching.fuzzy_best_match(deals, comp))
    first = matching.first_deal_per_company(matched).where(F.col("deal_year") <= FIRST_YEAR)
    return first.join(comp.select("orgnr", strip("company_name").alias("company_name")), "orgnr").select(
        "orgnr", "company_name", "deal_year"
    )


TRAINING_COLUMNS = (
    "orgnr",
    "company_name",
    "label",
    "year",
    "board_changes_last_year",
    *[f"{m}_slog" for m in panel.METRICS],
    *[f"{m}_yoy" for m in panel.METRICS],
    "profit_margin",
    "nace",
)


def training_set(
    companies: DataFrame,
    deals: DataFrame,
    board: DataFrame,
    event_pick: str = "first",
    best: DataFrame | None = None,
) -> DataFrame:
    """The company-year training table: label, lagged board changes, signed logs, growth and margin.

    Growth and margin use the raw values; signed logs fill NULL with 0 after
    that; the window for growth is the only one and is partitioned by orgnr.
    """
    p = _raw_panel(companies, deals, board, event_pick, best)
    p = panel.next_year_label(p)
    p = panel.yoy_growth(p)
    p = panel.profit_margin(p)
    p = panel.signed_log_metrics(p)
    return p.select(*TRAINING_COLUMNS)


def training_set_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table over the raw tables of ``data_dir``, lazily (nothing is written)."""
    return training_set(read_table(spark, data_dir, COMPANIES), dated_deals(spark, data_dir), board_changes(spark, data_dir))


def build_training_set(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build, report on and write the training table, replacing an earlier one; returns the written table.

    The report (match rates, and company rows and company-years removed as
    repeats of an orgnr) is logged and written as a one-row table to
    ``reports/training_set`` below the work folder.
    """
    companies = read_table(spark, data_dir, COMPANIES)
    deals = dated_deals(spark, data_dir)
    board = board_changes(spark, data_dir)
    comp = cleaning.company_master(companies)
    # The matches feed both the report and the table, so they are computed and written once.
    best = write_and_reload(matching.fuzzy_best_match(deals, comp), run_path(spark, "best_matches"))
    rates = matching.match_rate_report(deals, best, matching.company_deals(deals, best))
    n_years = len({year for _, year, _, _ in panel.metric_headers(companies.columns)})
    repeats = companies.where(F.col("orgnr").isNotNull()).agg(
        (F.count(F.lit(1)) - F.count_distinct("orgnr")).cast("long").alias("company_rows_removed")
    )
    report = write_and_reload(
        matching.one_row(rates, repeats).withColumn(
            "company_years_removed", (F.col("company_rows_removed") * n_years).cast("long")
        ),
        output_path(spark, "reports", "training_set"),
    ).first()
    log.info("training set report: %s", report.asDict() if report else {})
    table = training_set(companies, deals, board, best=best)
    return replace_table(table, out or output_path(spark, "training_set"))
