"""URL allow and block rules as a sort-merge range join.

A rule names a host, with all its subdomains, and the beginning of a path.
Hosts are reversed, label by label (``com.example``), and a page's host is
looked up at each of its levels, so subdomains find the rules above them.  At one host
a path prefix is an interval of the sorted paths.  Rules and pages are sorted
together, and one sweep keeps a stack of the rules whose interval is open:
they are nested, and the top one is the longest.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealrank.session import ship_package

#: The verdict on pages that no rule fits.
DEFAULT_VERDICT = "allow"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _levels(host: Column) -> Column:
    """``www.example.com`` as ``com``, ``com.example`` and ``com.example.www``."""
    labels = F.reverse(F.split(host, r"\."))
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda n: F.array_join(F.slice(labels, F.lit(1), n), "."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows ``(level, salt, path, rule, verdict, host)`` to ``(host, path, rule, verdict)``; rules have no host."""
    group, active = None, []
    for batch in batches:
        found: list[tuple] = []
        for level, salt, path, rule, verdict, host in zip(*(c.to_pylist() for c in batch.columns)):
            if (level, salt) != group:
                group, active = (level, salt), []
            while active and not path.startswith(active[-1][0]):
                active.pop()
            if host is None:
                active.append((path, rule, verdict))
            elif active:
                found.append((host, path, *active[-1][1:]))
        columns = zip(*found) if found else [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["host", "path", "rule", "verdict"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``; ``rule`` is host and path
    together.  Of the rules that fit a page the longest wins, at equal length
    the one with the longer host, and of repeated rules ``block``.  Pages that no rule
    fits, those without a URL too, have a null rule and the ``default``
    verdict.  Ids may be null or repeat; other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)
    # Pages of a busy host are dealt over as many sweeps as there are shuffle partitions; each gets all rules of the host.
    salts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pages = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rules = rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = rules.select(
        F.array_join(F.reverse(F.split("host", r"\.")), ".").alias("level"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
        "path",
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.lit(None).cast("string").alias("host"),
    )
    names = pages.select("host", "path").distinct()
    probes = names.select(F.explode(_levels(F.col("host"))).alias("level"), F.pmod(F.xxhash64("host", "path"), F.lit(salts)).cast("int").alias("salt"), "path", "host")
    probes = probes.join(rules.select("level").distinct(), "level", "left_semi")
    none = F.lit(None).cast("string")
    rows = rules.unionByName(probes.select("level", "salt", "path", none.alias("rule"), none.alias("verdict"), "host"))
    rows = rows.repartition("level", "salt").sortWithinPartitions("level", "salt", "path", F.col("host").isNotNull())
    fits = rows.mapInArrow(_sweep, "host string, path string, rule string, verdict string")
    longest = F.max(F.struct(F.length("rule").alias("size"), F.locate("/", "rule").alias("host_size"), "rule", "verdict"))
    best = fits.groupBy("host", "path").agg(longest.alias("best"))
    judged = pages.join(best, ["host", "path"], "left")
    return judged.select(id_col, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
