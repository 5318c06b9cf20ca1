"""Physical plans: no all-pairs join in name matching, partitioned windows, pruned scans."""

from __future__ import annotations

import re

from dealrank.plans import preparation


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fuzzy_match_has_no_all_pairs_join(spark, sf_small):
    plan = _plan(preparation.fuzzy_best_match(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_training_set_windows_are_partitioned(spark, sf_small):
    plan = _plan(preparation.training_set_query(spark, sf_small))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows and all(part.strip() for part in windows)
    assert "CartesianProduct" not in plan


def test_name_paths_do_not_read_account_columns(spark, sf_small):
    plan = _plan(preparation.shared_company_keys(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("revenue_" not in s for s in schemas)


def test_results_outlive_later_runs(spark, sf_small, odd_dir):
    first = preparation.attach_registry_orgnr(spark, sf_small)
    n = spark.read.parquet(f"{sf_small}/deals.parquet").count()
    second = preparation.attach_registry_orgnr(spark, odd_dir)
    assert first.count() == n
    assert second.count() == spark.read.parquet(f"{odd_dir}/deals.parquet").count()


def test_date_audit_reads_each_table_once(spark, sf_small):
    assert _plan(preparation.date_parse_audit(spark, sf_small)).count("FileScan parquet") == 2
