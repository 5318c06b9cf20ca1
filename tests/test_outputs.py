"""Named output tables: replaced by each run, while frames of earlier runs stay readable."""

from __future__ import annotations

import os
import subprocess
import sys

from dealrank.operators import models
from dealrank.plans import modeling, preparation
from dealrank.sources.tables import latest_version, read_latest, replace_table


def test_a_name_stands_for_the_last_result(spark, tmp_path):
    path = str(tmp_path / "table")
    first = replace_table(spark.range(3), path)
    second = replace_table(spark.range(5), path)
    assert (first.count(), second.count(), read_latest(spark, path).count()) == (3, 5, 5)


def test_jobs_replace_their_output(spark, sf_small, odd_dir, tmp_path):
    path = str(tmp_path / "deals")
    first = preparation.attach_registry_orgnr(spark, sf_small, path)
    second = preparation.attach_registry_orgnr(spark, odd_dir, path)
    assert read_latest(spark, path).count() == second.count() != first.count() > 0


def test_lead_lists_are_replaced(spark, sf_small, tmp_path):
    path, quick = str(tmp_path / "leads"), models.TreeSettings(kind="forest", weighting="balanced", rounds=2, max_depth=2)
    table = modeling.training_table(spark, sf_small)
    first = modeling.rank_leads(table, quick, "quick", 7, path)
    modeling.rank_leads(table, quick, "quick", 4, path)
    folder = latest_version(spark, path)
    assert (first.count(), spark.read.parquet(f"{folder}/table").count()) == (7, 4)
    assert spark.read.option("header", True).csv(f"{folder}/csv").count() == 4


def test_jobs_write_without_a_configured_folder(sf_small, tmp_path):
    code = (
        "import sys\nfrom dealrank.session import local_session\nfrom dealrank.plans import preparation\n"
        "spark = local_session(2)\nassert not spark.conf.get('spark.checkpoint.dir', None)\n"
        "print('rows', preparation.attach_registry_orgnr(spark, sys.argv[1]).count())"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join([root, os.environ.get("PYTHONPATH", "")])}
    done = subprocess.run([sys.executable, "-c", code, sf_small], env=env, capture_output=True, text=True, timeout=300)
    assert "rows" in done.stdout, done.stderr[-2000:]
