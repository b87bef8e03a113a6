"""Tables updated incrementally from event streams, with the same results as the batch operators.

Late events are never dropped, so a watermark cannot bound the state. Tables keyed by date therefore keep
date-partitioned state on shared storage, where inactive dates add no processing cost (`daily`). Tables
keyed by user need one row per user regardless, in the table itself or in Spark's state store (`per_user`).

Each function starts a streaming query and returns it as a `LiveTable`. All state needed for recovery is
stored under the given folder, and every sink is idempotent when a batch is replayed.
"""
