"""Post leaderboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_distinct, desc, row_number

from feedscope.execution import with_join_hint, materialize
from feedscope.functions.metrics import (
    LIKE,
    VIEW,
    count_likes,
    count_rows,
    count_views,
    ctr,
)
from feedscope.operators.reshape import join_periods


def top_posts(feed: DataFrame, top_n: int = 1000) -> DataFrame:
    """Return the most viewed posts (ties: more likes, then smaller id) with their `place`, `viewers` and `ctr`.

    Counting distinct viewers for every post would shuffle about one row per event, so posts are ranked by
    event counts first, and a second scan counts viewers for the top posts only.
    """
    sort_order = [desc("views"), desc("likes"), asc("post_id")]
    ranked_posts = materialize(
        feed.filter(col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(count_views(), count_likes())
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("place", row_number().over(Window.orderBy(*sort_order)))
    )
    viewer_counts = (
        feed.filter(col("action") == VIEW)
        .join(with_join_hint(ranked_posts, top_n), "post_id", "left_semi")
        .groupBy("post_id")
        .agg(count_distinct("user_id").alias("viewers"))
    )
    return (
        ranked_posts.join(with_join_hint(viewer_counts, top_n), "post_id", "left")
        .fillna(0, ["viewers"])
        .select("place", "post_id", "views", "likes", "viewers", ctr().alias("ctr"))
    )


def contest_winners(feed: DataFrame, contests: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top posts first seen in each contest, by in-contest likes (ties: smaller id), with `likers`."""
    post_events = feed.filter(col("post_id").isNotNull())
    first_seen_dates = post_events.groupBy("post_id").agg(
        F.min("event_date").alias("first_seen")
    )
    like_counts = (
        join_periods(post_events.filter(col("action") == LIKE), contests)
        .groupBy("campaign_id", "start_date", "post_id")
        .agg(count_rows("likes"), count_distinct("user_id").alias("likers"))
    )
    rank_window = Window.partitionBy("campaign_id").orderBy(desc("likes"), "post_id")
    return (
        like_counts.join(first_seen_dates, "post_id")
        .filter("first_seen >= start_date")
        .select(
            "campaign_id",
            row_number().over(rank_window).alias("place"),
            "post_id",
            "likes",
            "likers",
        )
        .filter(col("place") <= top_n)
    )
