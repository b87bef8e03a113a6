"""Synthetic edge-case test data: ties, nulls, boundary IDs, special characters and malformed lines."""

import random
from datetime import datetime, timedelta

from tests.support import campaign_row, experiment_row, feed_row, message_row

_USER_IDS = [-(2**63), -7, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 2**63 - 1]
_BOT_USER_ID = 1
_TEXTS = [
    None,
    "unknown",
    "",
    " ",
    "iOS",
    "ios",
    r"\N",
    'a\t"b"\\\n',
    "\r\n",
    "\0",
    "\uffff",
    "😀",
]
_TIMES_OF_DAY = [
    "00:00:00",
    "00:14:59.999999",
    "00:15:00",
    "12:00:00",
    "23:59:59.999999",
]
_DAYS = [
    "09-03",
    "09-24",
    "09-25",
    "10-01",
    "10-12",
    "10-25",
    "10-26",
    "11-02",
    "11-03",
    "11-08",
    "11-11",
    "11-18",
]
_LOAD_DELAYS = [
    timedelta(0),
    timedelta(hours=46, minutes=59),
    timedelta(hours=47),
    timedelta(days=9),
]

GOOD_FEED_LINE = "7\t8\tview\t2023-10-01 10:00:00\t1\t30\tAland\tPort\tiOS\tads\t2"
GOOD_MESSAGE_LINE = "7\t8\t2023-10-01 10:00:00\t1\t30\tAland\tPort\tiOS\tads\t2"

# Variations of GOOD_FEED_LINE as (field index, replacement text, expected parse status).
FIELD_CASES = [
    (0, "-9223372036854775808", "ok"),
    (0, "0" * 30 + "7", "ok"),
    (0, "9223372036854775808", "bad_number"),
    (0, "+7", "bad_number"),
    (0, " 7", "bad_number"),
    (0, "٧", "bad_number"),
    (0, r"\N", "missing_key"),
    (0, "user_id", "header"),
    (1, r"\N", "ok"),
    (1, "", "bad_number"),
    (1, "8.0", "bad_number"),
    (2, "", "ok"),
    (3, "2024-02-29 00:00:00", "ok"),
    (3, "2023-09-03 00:30:00", "ok"),
    (3, "0001-01-01 00:00:00", "ok"),
    (3, "9999-12-31 23:59:59", "ok"),
    (3, "0000-01-01 00:00:00", "bad_time"),
    (3, "2023-02-29 00:00:00", "bad_time"),
    (3, "2023-10-01 24:00:00", "bad_time"),
    (3, "2023-10-01 10:00:60", "bad_time"),
    (3, "2023-10-01T10:00:00", "bad_time"),
    (3, "2023-10-01 10:00:00.5", "bad_time"),
    (3, "2023-10-1 10:00:00", "bad_time"),
    (3, r"\N", "missing_key"),
    (5, "2147483647", "ok"),
    (5, "2147483648", "bad_number"),
    (7, ' "Old\\nPort" ', "ok"),
    (7, "Old\tPort", "field_count"),
    (10, "2\n", "bad_number"),
    (10, "2\t", "field_count"),
]


def feed_line_with_field(field_index: int, text: str) -> str:
    fields = GOOD_FEED_LINE.split("\t")
    return "\t".join([*fields[:field_index], text, *fields[field_index + 1 :]])


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(1)
    choice = rng.choice

    def make_random_event() -> dict:
        date = f"2023-{choice(_DAYS)}"
        return {
            "user_id": _BOT_USER_ID if rng.random() < 1 / 3 else choice(_USER_IDS),
            "time": f"{date} {choice(_TIMES_OF_DAY)}",
            "loaded_at": str(datetime.fromisoformat(date) + choice(_LOAD_DELAYS)),
            "gender": choice([None, 0, 1]),
            "age": choice([None, -1, 30, 999]),
            "country": choice(_TEXTS[:3]),
            "city": choice(_TEXTS),
            "os": choice(_TEXTS),
            "source": choice([None, "ads", "organic", "Ads", "unknown"]),
            "exp_group": choice([None, 0, 1, 2, 3, 7]),
        }

    actions = ["view", "view", "like", "LIKE", None]
    feed = [
        feed_row(
            action=choice(actions), post_id=choice([None, 1, 2]), **make_random_event()
        )
        for _ in range(600)
    ]
    messages = [
        message_row(receiver_id=choice([None, 404, *_USER_IDS]), **make_random_event())
        for _ in range(300)
    ]
    # Two rows that differ only in which column is null.
    feed += [
        feed_row(2, "2023-10-01", gender=None, age=1),
        feed_row(2, "2023-10-01", gender=1, age=None),
    ]
    lines = [
        ("feed_actions", feed_line_with_field(field_index, text))
        for field_index, text, _ in FIELD_CASES
    ]
    lines += [
        (log_name, line)
        for log_name in ("feed_actions", "message_actions", "clicks")
        for line in (
            GOOD_FEED_LINE,
            GOOD_MESSAGE_LINE,
            GOOD_MESSAGE_LINE,
            "user_id",
            "",
            None,
        )
    ]
    return {
        "feed_actions": feed + feed[::9],
        "message_actions": messages + messages[::9],
        "export_lines": [
            {
                "line_id": -index,
                "file_name": "odd.tsv",
                "log_name": log_name,
                "line": line,
            }
            for index, (log_name, line) in enumerate(lines)
        ],
        "experiments": [
            experiment_row(1, "ab", 7, 0, "2023-09-01", "9999-12-31"),
            experiment_row(2, "ab", 8, 7, "2023-10-01", "2023-10-01"),
            experiment_row(3, "aa", 8, 9, "2023-10-01", "2023-10-07"),
        ],
        "campaigns": [
            campaign_row(1, "ads", "2023-09-03", "9999-12-31"),
            campaign_row(2, "contest", "0001-01-01", "2023-09-30"),
            campaign_row(3, "contest", "2023-09-03", "2023-09-24"),
        ],
    }
