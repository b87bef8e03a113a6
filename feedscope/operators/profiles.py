"""User profiles derived from the denormalized attributes on each event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from feedscope.operators.services import union_app_events
from feedscope.sources.schemas import ATTRIBUTES

# Break timestamp ties between a user's events by the greatest values in this column order; nulls sort lowest.
TIE_BREAK_COLUMNS = ("os", "gender", "age", "country", "city", "source", "exp_group")

PROFILE_FIELDS = [f"profile.{name}" for name in ATTRIBUTES]


def latest_profile() -> Column:
    """Return an aggregate that selects the `time` and attributes of the group's latest row as a `profile` struct."""
    return F.max(struct("time", *TIE_BREAK_COLUMNS)).alias("profile")


def user_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each user's attributes from their own latest event in either log, with `first_seen` and `last_seen`."""
    # max(struct) requires a sort, so first hash-aggregate to one row per user and attribute combination.
    user_attributes = (
        union_app_events(feed, messages)
        .groupBy("user_id", *ATTRIBUTES)
        .agg(F.min("time").alias("first_seen"), F.max("time").alias("time"))
    )
    return (
        user_attributes.groupBy("user_id")
        .agg(latest_profile(), F.min("first_seen").alias("first_seen"))
        .selectExpr(
            "user_id", *PROFILE_FIELDS, "first_seen", "profile.time AS last_seen"
        )
    )
