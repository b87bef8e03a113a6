"""DataFrame transformations that do not depend on storage paths or the current time.

Event logs must be in the format returned by `feedscope.sources.readers`. Operators that accept `by`
run separately for each group of those columns.
"""
