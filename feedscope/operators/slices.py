"""The daily slice table: six measures per user and day, summed by operating system, gender and age.

Both logs are first reduced to two kinds of partial aggregates (*tallies*). A presence tally has a null
`receiver_id` and holds a user's feed counts and latest timestamp for one set of attributes. A contact tally
holds the message count for a sender-receiver pair. Tallies are mergeable, so the nightly batch load and the
streaming job share every step. All steps are aggregations, which avoids join skew from popular receivers
or automated senders.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, last, lit, pmod, struct, when, xxhash64

from feedscope.execution import estimate_num_partitions
from feedscope.functions.metrics import LIKE, VIEW, count_rows, sums
from feedscope.operators.reshape import unpivot_dimensions
from feedscope.sources.schemas import MEASURES, SLICE_KEY

# Also the tie-breaking order for a user's events with the same timestamp.
DIMENSIONS = ("os", "gender", "age")

# `user_id` comes first because Spark's sort compares a prefix of the first key before anything else.
_USER_DAY = ("user_id", "event_date")
_FEED_COUNTS = ("feed_rows", "views", "likes")
_MESSAGE_COUNTS = ("messages_sent", "users_sent", "messages_received", "users_received")
_DELIVERED = "receiver_id IS NOT NULL"
# Number of salt buckets per user-day, to spread the contacts of a hot key (e.g. a help desk) across tasks.
_CONTACT_PARTS = 32


def daily_slices(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build the slice table for all dates in the logs, covering only users of both services."""
    return slices_of(event_tallies(feed, messages))


def slices_of(tallies: DataFrame, *, stored: bool = False) -> DataFrame:
    """Build the slice table from tallies. Set `stored` if they are already merged and materialized."""
    merged = tallies if stored else merge_tallies(tallies)
    return dimension_slices(users_of_both_services(user_days(merged, stored=stored)))


def user_day_measures(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the attributes and six measures per day for every user of either service."""
    return users_of_any_service(user_days(merge_tallies(event_tallies(feed, messages))))


def user_message_counts(messages: DataFrame) -> DataFrame:
    """Count messages sent and received, and distinct receivers and senders, per user and day."""
    contacts = (
        messages.filter(_DELIVERED)
        .groupBy(*_USER_DAY, "receiver_id")
        .agg(count_rows("messages"))
    )
    return (
        _explode_sender_receiver(contacts)
        .groupBy("event_date", "user_id")
        .agg(*sums(*_MESSAGE_COUNTS))
    )


def event_tallies(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Emit one unmerged tally per event and kind, dropping messages without a receiver. Supports streaming."""
    delivered = messages.filter(_DELIVERED)
    presence_cols = [*_USER_DAY, *DIMENSIONS, "time"]
    feed_tallies = feed.selectExpr(
        *presence_cols,
        "1L AS feed_rows",
        f"bigint(action = '{VIEW}') AS views",
        f"bigint(action = '{LIKE}') AS likes",
    )
    message_tallies = delivered.selectExpr(
        "*", "explode(array(false, true)) AS is_contact"
    ).selectExpr(
        *_USER_DAY,
        *(f"if(is_contact, NULL, {name}) AS {name}" for name in (*DIMENSIONS, "time")),
        "if(is_contact, receiver_id, NULL) AS receiver_id",
        "if(is_contact, 1L, NULL) AS messages",
    )
    return feed_tallies.unionByName(message_tallies, allowMissingColumns=True)


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Aggregate to one tally per user, day and set of attributes, and one per sender, day and receiver."""
    return tallies.groupBy(*_USER_DAY, "receiver_id", *DIMENSIONS).agg(
        F.max("time").alias("time"), *sums(*_FEED_COUNTS, "messages")
    )


def user_days(tallies: DataFrame, *, stored: bool = False) -> DataFrame:
    """Aggregate merged tallies into daily measures for each user who was active or received a message.

    `profile` holds the attributes of the user's latest own event that day; it is null for receive-only users.
    If `stored` is set, the materialized tallies are scanned twice to shuffle less data, with the same result.

    The partition count scales with the input. By default, Spark would sort the exploded sender and receiver rows in
    the tasks that still hold the merged tallies, and would size those tasks by compressed bytes.
    """
    num_partitions = estimate_num_partitions(tallies)
    count_cols = (*_FEED_COUNTS, *_MESSAGE_COUNTS)
    with_profile = tallies.withColumn(
        "profile", when(isnull("receiver_id"), struct("time", *DIMENSIONS))
    )
    subtotals = (
        _aggregate_by_kind(with_profile)
        if stored
        else _partially_aggregate(with_profile, num_partitions)
    )
    return (
        subtotals.repartition(num_partitions, "user_id")
        .groupBy(*_USER_DAY)
        .agg(F.max("profile").alias("profile"), *sums(*count_cols))
        .fillna(0, count_cols)
    )


def users_of_both_services(days: DataFrame) -> DataFrame:
    """Return user-days with a feed event and a sent or received message, using that day's attributes."""
    return _flatten_profile(
        days.filter("feed_rows > 0 AND messages_sent + messages_received > 0")
    )


def users_of_any_service(days: DataFrame) -> DataFrame:
    """Return all user-days, forward-filling receive-only days from the user's own profile, never the sender's."""
    history_window = (
        Window.partitionBy("user_id")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _flatten_profile(
        days.withColumn(
            "profile", last("profile", ignorenulls=True).over(history_window)
        )
    )


def dimension_slices(
    described: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Sum user-day measures by date, dimension and dimension value.

    `users_sent` and `users_received` sum each user's distinct contacts; they are not distinct counts per slice.
    """
    return (
        unpivot_dimensions(described, dimensions)
        .groupBy(*SLICE_KEY)
        .agg(*sums(*MEASURES))
    )


def diff_slices(stored: DataFrame, updated: DataFrame) -> DataFrame:
    """Return the 'insert', 'update' and 'delete' changes from `stored` to `updated`, with the new measures."""
    before = stored.select(*SLICE_KEY, struct(*MEASURES).alias("before"))
    after = updated.select(*SLICE_KEY, struct(*MEASURES).alias("after"))
    change_type = "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END"
    return (
        before.join(after, list(SLICE_KEY), "full")
        .filter("before IS DISTINCT FROM after")
        .selectExpr(*SLICE_KEY, f"{change_type} AS change", "after.*")
    )


def _aggregate_by_kind(tallies: DataFrame) -> DataFrame:
    """Union the presence tallies with message counts aggregated per user and day.

    Only contact tallies are skewed by user, so only they need an extra shuffle, which omits the attributes.
    """
    presence = tallies.filter(isnull("receiver_id")).select(
        *_USER_DAY, "profile", *_FEED_COUNTS
    )
    contacts = (
        _explode_sender_receiver(tallies.filter(_DELIVERED))
        .groupBy(*_USER_DAY)
        .agg(*sums(*_MESSAGE_COUNTS))
    )
    return presence.unionByName(contacts, allowMissingColumns=True)


def _partially_aggregate(tallies: DataFrame, num_partitions: int) -> DataFrame:
    """Pre-aggregate counts by salted user-day key, scanning the tallies and their source logs only once."""
    salt = pmod(xxhash64("user_id", "receiver_id"), lit(_CONTACT_PARTS))
    return (
        _explode_sender_receiver(tallies.withColumn("part", salt))
        .repartition(num_partitions, *_USER_DAY, "part")
        .groupBy(*_USER_DAY, "part", "profile")
        .agg(*sums(*_FEED_COUNTS, *_MESSAGE_COUNTS))
    )


def _explode_sender_receiver(tallies: DataFrame) -> DataFrame:
    """Explode each contact tally into a sender row and a receiver row. Other rows are emitted once."""
    exploded = tallies.selectExpr(
        "*", f"explode_outer(if({_DELIVERED}, array(false, true), NULL)) AS received"
    )
    return exploded.selectExpr(
        "* EXCEPT (user_id)",
        "if(received, receiver_id, user_id) AS user_id",
        "if(NOT received, messages, 0) AS messages_sent",
        "if(NOT received, 1, 0) AS users_sent",
        "if(received, messages, 0) AS messages_received",
        "if(received, 1, 0) AS users_received",
    )


def _flatten_profile(days: DataFrame) -> DataFrame:
    return days.select(
        "event_date", "user_id", *(f"profile.{name}" for name in DIMENSIONS), *MEASURES
    )
