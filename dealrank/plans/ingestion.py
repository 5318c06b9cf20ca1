"""Jobs over a deal inbox: combine its workbooks into one deal table, report per file, attach registry ids.

The inbox is given as a file listing with the columns of Spark's
``binaryFile`` source; the jobs here read it from the ``deal_workbooks``
table of a data folder.  Decoded records are written once below the
session's work folder, so the report, the header discovery and the combined
table all read the written records instead of decoding the files again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealrank.operators import deal_reports, matching
from dealrank.session import output_path, run_path
from dealrank.sources import workbooks
from dealrank.sources.tables import DEAL_WORKBOOKS, DEALS, REGISTRY, read_table, replace_table, write_and_reload

log = logging.getLogger("dealrank")


def decoded_inbox(files: DataFrame, folder: str = "inbox", out: str | None = None) -> DataFrame:
    """Decode the selected workbooks once and return the written records (rows and file statuses)."""
    spark = files.sparkSession
    decoded = workbooks.decode_workbooks(workbooks.selected_files(files, folder))
    return write_and_reload(decoded, out or run_path(spark, "inbox_decoded"))


def combine_workbooks(files: DataFrame, folder: str = "inbox", out: str | None = None) -> DataFrame:
    """The combined deal table of an inbox, written as the new content of ``out`` (``combined_deals`` in the work folder by default)."""
    spark = files.sparkSession
    decoded = decoded_inbox(files, folder)
    combined = workbooks.combined_rows(decoded, workbooks.header_names(decoded))
    return replace_table(combined, out or output_path(spark, "combined_deals"))


def combine_deal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data row of each selected workbook's first sheet, columns united by header name."""
    return combine_workbooks(read_table(spark, data_dir, DEAL_WORKBOOKS))


def workbook_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selected workbook: ok or error, and the number of data rows it gave."""
    return workbooks.ingest_report(decoded_inbox(read_table(spark, data_dir, DEAL_WORKBOOKS)))


def workbooks_to_enriched_deals(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Combine the inbox, then attach registry orgnrs to every combined row; both tables are written."""
    combined = combine_workbooks(read_table(spark, data_dir, DEAL_WORKBOOKS))
    enriched = matching.attach_registry_orgnr(combined, read_table(spark, data_dir, REGISTRY))
    return replace_table(enriched, out or output_path(spark, "enriched_combined_deals"))


def merged_deal_list(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The deal list and the inbox workbooks as one written table, with deals that were listed before marked."""
    inbox = combine_workbooks(read_table(spark, data_dir, DEAL_WORKBOOKS))
    merged = deal_reports.merged_deal_list(read_table(spark, data_dir, DEALS), inbox)
    merged = replace_table(merged, out or output_path(spark, "merged_deals"))
    rows, repeats = merged.agg(F.count("*"), F.count_if("is_repeat")).first()
    log.info("merged deal list: %d rows, %d of them repeats", rows, repeats)
    return merged
