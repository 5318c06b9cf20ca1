"""Incremental jobs with Structured Streaming: enrich arriving deals, count arriving appointments, ingest an inbox.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder, starts the query and returns the ``StreamingQuery``.  Progress lives
in the checkpoint, so a stopped job restarts where it left off: the file
sinks commit each micro-batch once through their metadata log, and the
counts table writes each batch under its batch id, replacing what a replayed
batch wrote before.  Outputs and checkpoints belong in a shared folder
(``spark.checkpoint.dir`` on a cluster).

``read_*`` functions give the current result of a job's output folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealrank.operators import cleaning, matching, panel
from dealrank.sources import workbooks


def _start(writer, available_now: bool):
    return writer.trigger(availableNow=True).start() if available_now else writer.start()


# --- deals against the registry ------------------------------------------------------------------


def enrich_deal_stream(
    deals: DataFrame, registry: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append every arriving deal row with its registry orgnr (stream-static left join) to ``out``.

    ``registry`` is a static table; its name index is a key-unique aggregate,
    so the join never multiplies a deal.  Each micro-batch is committed once
    by the Parquet sink's log.
    """
    enriched = matching.attach_registry_orgnr(deals, registry)
    writer = (
        enriched.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return _start(writer, available_now)


def read_appended(spark, out: str) -> DataFrame:
    """The committed rows of a Parquet streaming sink (files of failed attempts are not listed)."""
    return spark.read.parquet(out)


# --- board appointment counts --------------------------------------------------------------------


def board_count_stream(board: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep appointment counts per (orgnr, appointed year) up to date as announcements arrive.

    A stateful aggregation with no watermark: an announcement registered
    years after the appointment still updates its year, so nothing is dropped
    for lateness.  The state holds one count per (orgnr, year) and is spread
    over the shuffle partitions.  Each batch's changed counts are written to
    ``out/batch_id=<n>``, replacing that folder, so a replayed batch writes
    the same rows again instead of adding to them.
    """
    counts = panel.events_per_year(cleaning.clean_board_changes(board))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    return _start(writer, available_now)


def read_counts(spark, out: str) -> DataFrame:
    """Current counts: per (orgnr, appointed_year) the count written by the latest batch."""
    updates = spark.read.parquet(out)
    return updates.groupBy("orgnr", "appointed_year").agg(
        F.max_by("n_changes", "batch_id").cast("long").alias("n_changes")
    )


# --- inbox of workbooks ------------------------------------------------------------------------------


def workbook_inbox_stream(
    files: DataFrame, out: str, checkpoint: str, folder: str = "inbox", available_now: bool = True
) -> StreamingQuery:
    """Decode each arriving workbook once and append its rows and its status record to ``out``.

    ``files`` is a stream with the columns of the ``binaryFile`` source; each
    file is decoded in the micro-batch it arrives in.  Unreadable files add
    one ``error`` status record and no rows.
    """
    decoded = workbooks.decode_workbooks(workbooks.selected_files(files, folder))
    writer = (
        decoded.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return _start(writer, available_now)


def read_inbox(spark, out: str) -> tuple[DataFrame, DataFrame]:
    """(combined deal rows, per-file report) from the output of ``workbook_inbox_stream``."""
    decoded = spark.read.parquet(out)
    combined = workbooks.combined_rows(decoded, workbooks.header_names(decoded))
    return combined, workbooks.ingest_report(decoded)
