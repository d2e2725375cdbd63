"""Small edge-case datasets for all input tables: nulls, duplicates, ties and boundary values.

All data is synthetic, including the log text and the malformed JSON.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

from nextreel.sources import tables
from tests.support import at, write_rows

LOWEST, HIGHEST = -(2**63), 2**63 - 1
USERS = [LOWEST, -5, 0, HIGHEST, *range(1, 41)]
ITEMS = [LOWEST, -1, 0, HIGHEST, *range(2**33, 2**33 + 40)]
TAGS = [
    "a",
    "A",
    "a ",
    "",
    None,
    "\xe9",
    "e\u0301",
    "\uff5e",
    "\U0001f338",
    "b",
    "c",
    "d",
]
LEVELS = [
    "TRACE",
    "DEBUG",
    "INFO",
    "SUCCESS",
    "WARNING",
    "ERROR",
    "CRITICAL",
    "info",
    " ERROR",
    "",
]
MESSAGES = [
    None,
    "",
    "a - b",
    "try 12 of 345",
    "try 6 of 7",
    "x\r\ny\n",
    "x\r",
    "\u0663\u2028z",
]
FOLDERS = [
    "src/",
    "api/x/",
    "utils/",
    "pipelines/",
    "utilities/",
    "ui/",
    "",
    "\u3000src/",
    "Src/",
]
STEMS = [
    "log",
    "catalog",
    "a_b",
    "axb",
    "a.b",
    "100%",
    "",
    "__init__",
    "application",
    "\U0001f338",
]

# Cutoff timestamps used by the queries, and offsets that fall on or next to those boundaries.
BOUNDARY_TIMESTAMPS = [
    at(f"2025-{day}") for day in ("03-09", "09-30", "10-01", "11-01", "12-01", "12-25")
]
TICK = timedelta(microseconds=1)
TIME_OFFSETS = [timedelta(seconds=n) for n in (0, 0, 60, 1800, 3600, 86400, 7 * 86400)]


def write_tables(
    data_dir: Path, rows_by_table: dict[tables.Table, list[tuple]]
) -> None:
    """Write each table's rows to its location under ``data_dir``."""
    for table, records in rows_by_table.items():
        write_rows(table.location(data_dir), table, records)


def make_rows(seed: int = 1) -> dict[tables.Table, list[tuple]]:
    """Generate the rows for every table, in no particular order."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.06 else value

    def random_offset():
        return choice(TIME_OFFSETS) * choice([1, 1, -1]) + TICK * choice(
            [0, 0, 0, 1, -1]
        )

    def random_timestamp():
        return choice(BOUNDARY_TIMESTAMPS) + random_offset()

    def random_tags():
        return maybe_null(rng.choices(TAGS, k=rng.randrange(7)))

    def random_block():
        return maybe_null(choice(["big", "big", "big", "big", "Big", ""]))

    def random_path():
        prefix = (
            choice(FOLDERS)
            if rng.random() < 0.6
            else choice(["tests/test_", "tests/log/"])
        )
        return prefix + choice(STEMS) + choice([".py"] * 6 + [".py\t", ".md", ""])

    def random_feedback():
        ts = random_timestamp() if rng.random() < 0.98 else at("1969-12-31 23:59:59.5")
        weight = choice(
            [0.25, 1.0, 2.5, 6.0] * 8 + [0.0, -1.0, math.nan, math.inf, None]
        )
        user = 1 if rng.random() < 0.33 else choice(USERS[:-6])
        item = choice(ITEMS[:5]) if rng.random() < 0.6 else choice(ITEMS[:-3])
        return (
            maybe_null(user),
            maybe_null(item),
            maybe_null(ts),
            weight,
            max(ts + random_offset(), BOUNDARY_TIMESTAMPS[0]),
        )

    def random_payload():
        event = {
            "event_id": choice(["e1", "E1", "e2", "e3", "e4", "e5", "", 7]),
            "user_id": choice([1, 2, 3, LOWEST, HIGHEST, HIGHEST + 1, "1", None]),
            "item_id": choice([1, 2, 3, 4, 5, 1.0, True]),
            "ts": choice(["2025-03-04", "2025-02-28", "2025-02-29"])
            + choice(
                [
                    "T05:06:07Z",
                    "T23:59:59.5-03:30",
                    "T00:00:00.123456+09:00",
                    "T05:06:07",
                ]
            ),
            "weight": choice([1, 0.5, 1e-9, 0, "2", [1]]),
        }
        text = json.dumps(event)
        return choice([text] * 12 + [None, text[:-1], f"[{text}]", text + text])

    def random_log_line():
        timestamp = (
            choice(["2025-03-04", "2025-03-04", "2025-02-30"]) + "T05:06:07.000080"
        )
        header = f"{timestamp}{choice(['+0000', '-0330'])} - {choice(LEVELS)} - "
        return choice([header, header + "a - b ", header[:-1], "", "  at line 3"])

    def with_duplicates(records):
        return rng.sample(records + records[::9], len(records) + len(records[::9]))

    commits = [f"c{n}" for n in range(60)]
    requests = [
        (
            n,
            maybe_null(choice(USERS[:9])),
            random_timestamp(),
            maybe_null(choice(["control", "trial", "Trial"])),
        )
        for n in range(60)
    ]
    return {
        tables.FEEDBACK: with_duplicates([random_feedback() for _ in range(1200)]),
        tables.TITLES: [
            (
                item,
                random_block(),
                random_tags(),
                "name",
                maybe_null(
                    " ".join(
                        rng.choices(["One", "one", "two2", "\xc9a", "-", "x_y"], k=4)
                    )
                ),
                maybe_null(random_timestamp().date()),
                choice([None, 12345, item, choice(ITEMS), ITEMS[index], ITEMS[index]]),
            )
            for index, item in enumerate(ITEMS[1:])
        ],
        tables.VIEWERS: [(user, None, random_tags()) for user in USERS if user != 2],
        tables.TITLE_UPDATES: with_duplicates(
            [
                (
                    n,
                    maybe_null(choice(ITEMS[:12])),
                    maybe_null(choice(BOUNDARY_TIMESTAMPS)),
                    maybe_null(choice(["upsert", "upsert", "delete", "UPSERT"])),
                    random_block(),
                    random_tags(),
                )
                for n in range(40)
            ]
        ),
        tables.FEEDBACK_INBOX: [
            (n, random_timestamp(), random_payload())
            for n in rng.sample(range(400), 400)
        ],
        tables.IMPRESSIONS: with_duplicates(
            [
                (*request, slot, choice(ITEMS[:9]))
                for request in requests
                for slot in range(choice([2, 12]))
            ]
        ),
        tables.REPO_COMMITS: [
            (
                commit,
                choice(["r", "r", "R"]),
                maybe_null(choice("xyz")),
                random_timestamp(),
                maybe_null(rng.randrange(14)),
            )
            for commit in commits[4:]
        ],
        tables.FILE_CHANGES: with_duplicates(
            [
                (
                    choice(commits[:-6] + ["c9"] * 20),
                    maybe_null(choice("AAMMMCRDTm")),
                    maybe_null(random_path()),
                )
                for _ in range(500)
            ]
        ),
        tables.STAGED_LISTINGS: [
            (
                n,
                "r",
                random_timestamp(),
                choice([0] * 8 + [1, -9]),
                maybe_null(
                    choice(["\n", "\r\n", "\u2028", "\x0b"]).join(
                        random_path() for _ in range(n % 12)
                    )
                ),
            )
            for n in range(80)
        ],
        tables.LOG_RECORDS: [
            (
                n,
                choice(BOUNDARY_TIMESTAMPS[:2]) + TICK * choice([0, 1, 1, -1]),
                choice(BOUNDARY_TIMESTAMPS[:3])
                + random_offset()
                + choice(TIME_OFFSETS[:3]),
                maybe_null(choice(LEVELS + ["ERROR"] * 6)),
                choice([None, "", " ", "api", "API"]),
                choice(MESSAGES),
            )
            for n in range(700)
        ],
        tables.LOG_ARCHIVE: [
            (f"logs/{n % 5}.log", n // 2 + 1, random_log_line())
            for n in rng.sample(range(200), 200)
        ],
    }
