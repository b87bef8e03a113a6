"""Data extraction jobs: ad-hoc SQL, TSV exports and sorted extracts."""

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedscope.execution import resolve_output_dir
from feedscope.functions.dates import Period, day_start
from feedscope.operators.kpis import user_feed_counts
from feedscope.operators.ranking import number_rows
from feedscope.plans.defaults import EXTRACT_PERIOD
from feedscope.sources import catalog, files
from feedscope.sources.readers import catalog_namespace, read_feed, table_path
from feedscope.sources.schemas import FEED
from feedscope.sources.tsv import read_tsv, write_tsv
from feedscope.sources.writers import write_table, write_tables

PREVIEW_ROWS = 5

DAILY_CTR_QUERY = """
WITH events AS (
    -- A log's own event_date column, which prunes its day folders, takes precedence over the alias.
    SELECT to_date(time) AS event_date, event_date AS day, user_id, action FROM {db}.feed_actions
),
user_days AS (
    SELECT day AS event_date,
           user_id,
           count_if(action = 'view') AS user_views,
           count_if(action = 'like') AS user_likes
    FROM events
    GROUP BY day, user_id
)
SELECT event_date,
       count(*) AS dau,
       sum(user_views) AS views,
       sum(user_likes) AS likes,
       try_divide(likes, views) AS ctr,
       avg(try_divide(user_likes, user_views)) AS mean_user_ctr
FROM user_days
GROUP BY event_date
HAVING event_date BETWEEN :start AND :end
"""


def sql_query_run(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = DAILY_CTR_QUERY,
    namespace: str | None = None,
    tables: Sequence[str] = (FEED,),
    period: Period = EXTRACT_PERIOD,
    parameters: Mapping[str, object] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run Spark SQL against the tables in `data_dir`. The default query returns daily pooled and mean user CTR.

    Tables are registered as external tables in `namespace`, which defaults to a name derived from `data_dir`.
    Catalog tables are queried in their own namespace. In the query, `{db}` is replaced with the namespace,
    `:start` and `:end` are bound to `period`, and other named markers to `parameters`. For date-partitioned
    logs, filter on `event_date` to enable partition pruning.
    """
    if catalog_namespace(data_dir):
        namespace = catalog_namespace(data_dir)
    else:
        namespace = (
            namespace
            or f"feedscope_{uuid.uuid5(uuid.NAMESPACE_URL, files.qualify_path(spark, data_dir)).hex}"
        )
        catalog.create_namespace(
            spark, namespace, resolve_output_dir(spark, output_dir)
        )
        for table in tables:
            catalog.register_table(spark, namespace, table, table_path(data_dir, table))
    return catalog.run_sql(
        spark,
        sql,
        namespace,
        {"start": period.start, "end": period.end, **(parameters or {})},
    )


def user_day_tsv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export views and likes per day, user, city and OS to `user_days_tsv`, then read back and return the export."""
    counts_df = user_feed_counts(
        read_feed(spark, data_dir, period), ["event_date", "city", "os"]
    )
    export_df = counts_df.select(
        "event_date", "user_id", "city", "os", "views", "likes"
    )
    return read_tsv(
        spark,
        write_tsv(export_df, resolve_output_dir(spark, output_dir), "user_days_tsv"),
        export_df.schema,
    )


def feed_sorted_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = EXTRACT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the raw feed events in `period` to `feed_extract`, numbered and sorted by time across output files.

    `feed_extract_preview` contains the first rows, and `feed_extract_summary` contains the row count and date range.
    """
    sort_cols = ["time", "user_id", "post_id", "action"]
    extract_df = number_rows(
        read_feed(spark, data_dir, period).select(*sort_cols), sort_cols
    ).select(
        "row_no", day_start().alias("day_start"), "time", "action", "user_id", "post_id"
    )
    folder = resolve_output_dir(spark, output_dir)
    written_df = write_table(extract_df, folder, "feed_extract")
    write_tables(
        folder,
        feed_extract_preview=written_df.filter(col("row_no") <= PREVIEW_ROWS),
        feed_extract_summary=written_df.selectExpr(
            "count(*) AS row_count",
            "to_date(min(day_start)) AS first_day",
            "to_date(max(day_start)) AS last_day",
        ),
    )
    return written_df
