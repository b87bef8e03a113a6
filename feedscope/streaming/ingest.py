"""Exactly-once streaming ingestion of export lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.execution import run_concurrently, materialize
from feedscope.functions.metrics import sums
from feedscope.sources import exports
from feedscope.sources.daily_table import DailyTable
from feedscope.sources.readers import table_path
from feedscope.sources.schemas import EVENTS
from feedscope.sources.writers import write_table
from feedscope.streaming.runner import LiveTable, start
from feedscope.streaming.upsert_table import UpsertTable

_FILE = ["log_name", "file_name"]


def export_ingest(
    lines_df: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Append valid lines to their log and invalid lines to `quarantine`, tracking per-file counts in `ledger`.

    Logs use their standard table names, so `folder` can serve as the data directory for other jobs and streams.
    Each micro-batch writes to its own partitions, so replays do not create duplicates.
    """
    spark = lines_df.sparkSession
    parsed_stream = exports.parse_lines(lines_df)
    logs = {
        name: DailyTable.open(
            spark, table_path(folder, name), exports.stored_schema(name)
        )
        for name in EVENTS
    }
    ledger = UpsertTable(
        spark,
        f"{folder}/ledger_state",
        exports.summarize_files(parsed_stream).schema,
        _FILE,
    )

    def update_ledger(parsed_df: DataFrame, batch_id: int) -> None:
        updates_df = exports.summarize_files(parsed_df)
        existing_df = ledger.read(batch_id - 1).join(updates_df, _FILE, "left_semi")
        agg_exprs = [
            *sums("headers", "accepted", "rejected"),
            F.max("last_time").alias("last_time"),
        ]
        ledger.upsert(
            existing_df.unionByName(updates_df).groupBy(*_FILE).agg(*agg_exprs),
            batch_id,
        )
        write_table(ledger.read(batch_id), folder, "ledger")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(batch_df)
        run_concurrently(
            *(
                partial(
                    log.write_batch, exports.accepted_events(parsed_df, name), batch_id
                )
                for name, log in logs.items()
            ),
            partial(
                write_table,
                exports.rejected_lines(parsed_df),
                folder,
                f"quarantine/batch={batch_id}",
            ),
            partial(update_ledger, parsed_df, batch_id),
        )

    return LiveTable(
        start(parsed_stream, process_batch, folder, "export_ingest", interval),
        ledger.read,
    )
