"""Default job dates from the autumn 2023 analyses. Jobs never derive these from the system clock."""

from datetime import date

from feedscope.functions.dates import Period

LOAD_RUN_DATE = date(2023, 11, 9)
REPORT_RUN_DATE = date(2023, 11, 19)
RETENTION_RUN_DATE = date(2023, 10, 26)

EXTRACT_PERIOD = Period(date(2023, 9, 3), date(2023, 11, 3))
TRAINING_PERIOD = Period(date(2023, 9, 3), date(2023, 11, 2))
AUDIENCE_PERIOD = Period(date(2023, 9, 3), date(2023, 12, 2))

# The week before the ranking experiments began.
UNTREATED_PERIOD = Period(date(2023, 9, 21), date(2023, 9, 27))

# The October posting contest, plus one day for activity to return to baseline.
ANOMALY_PERIOD = Period(date(2023, 10, 12), date(2023, 10, 19))
