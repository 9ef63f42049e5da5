"""Generators for small edge-case tables. Low-cardinality values make ties, key collisions and dirty data common.

All accounts, credentials and corrupted text are synthetic.
"""

import json
import random
from pathlib import Path

from meterbook.schema import (
    AMOUNT,
    CACHE_HIT,
    CACHE_MISS,
    COST,
    OUTPUT_TOKENS,
    REQUEST_COUNT,
    TableSpec,
)
from tests.support import SCHEMAS, make_archive, at, read_table, write_table

# The last two user IDs sort differently by code point than by UTF-16 code unit.
USERS = ["u1", "u1", "u1", "U1", "", "\uff5e", "\U0001f600"]
VALID_DAYS = [f"2026-04-{day}" for day in range(19, 31)] + [
    f"2026-05-0{day}" for day in range(1, 8)
]
MALFORMED_DAYS = [
    "",
    "2026/05/06",
    "2026-5-6",
    "2026-02-30",
    "2026-05-06T00:00:00Z",
    "2026-05-06\n",
    "2026-13-01",
]
DAYS = [
    *VALID_DAYS,
    *MALFORMED_DAYS,
    "2025-12-31",
    "2026-01-01",
    "2026-05-31",
    "2026-06-01",
]
NUMBERS = [
    "0",
    "0.1",
    "0.2",
    "0.3",
    "0.01",
    "1",
    "1.0",
    "5",
    "5",
    "10",
    "100",
    "990",
    "-0.3",
    "-5",
]
DIRTY_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "1,234.00",
    "12 est.",
    "1.2e+03",
    "+3",
    ".5",
    "7e",
    "~4",
    " 2",
    "\uff15",
]

VALUES = {
    "user_id": USERS,
    "utc_date": DAYS,
    "model": ["chat-base", "chat-base", "Chat-Base", ""],
    "wallet_type": ["paid", "paid", "refund", ""],
    "cost": NUMBERS + DIRTY_NUMBERS,
    "currency": ["CNY", "CNY", "CNY", "CNY", "USD", ""],
    "api_key_name": [
        "prod",
        "prod",
        "",
        " prod",
        'a,"b"\\\r\nc',
        "null",
        "\u00e9",
        "e\u0301",
    ],
    "api_key": [None] * 900 + [""] * 300 + [f"made-up-{index}" for index in range(30)],
    "type": [
        CACHE_HIT,
        CACHE_HIT,
        CACHE_MISS,
        CACHE_MISS,
        OUTPUT_TOKENS,
        REQUEST_COUNT,
        "",
        "X_TOKENS",
    ],
    "price": [None, "", "0", "2e-6", "0.00000200", "0.01", "0.1", "-1", "n/a"],
    "amount": [None, *NUMBERS, *DIRTY_NUMBERS],
}
FIRST_ID = 2**62


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(11)
    for spec, size in ((COST, 700), (AMOUNT, 2000)):
        write_table(output_dir, spec.name, generate_stored_rows(rng, spec, size))
        write_table(output_dir, f"{spec.kind}_records", records(rng, spec, size))
    write_table(
        output_dir,
        "legacy_cost",
        [(n, *_random_fields(rng, COST, 0.03), "f") for n in range(400)],
    )
    write_table(
        output_dir,
        "legacy_amount",
        [
            (
                n,
                *_random_fields(rng, AMOUNT, 0.05),
                rng.choice([None, "", "made***1"]),
                "f",
            )
            for n in range(1500)
        ],
    )
    write_table(output_dir, "balance_responses", generate_balance_responses(rng, 300))
    write_table(
        output_dir,
        "report_requests",
        [_random_request(rng, FIRST_ID + n) for n in range(400)],
    )
    write_table(output_dir, "export_files", export_files(rng, 400))
    write_table(
        output_dir, "misuse_tickets", [_random_ticket(rng, n) for n in range(200)]
    )


def write_extreme_copy(source: str, output_dir: Path) -> None:
    """Copy the tables in `source`, replacing a few numbers and dates with extreme values."""
    rng = random.Random(12)
    extreme_numbers = ["1e30", "-1e30", "9" * 17, "9" * 40, "1e-40"] * 9 + [
        "1e200",
        "1e999",
        "-1e999",
    ]
    extreme_dates = {
        "2025-12-31": "0001-01-01",
        "2026-01-01": "1582-10-10",
        "2026-06-01": "9999-12-31",
    }

    def inject_extreme_value(column: str, value: object) -> object:
        if column in ("cost", "price", "amount") and rng.random() < 0.02:
            return rng.choice(extreme_numbers)
        return extreme_dates.get(value, value) if column == "utc_date" else value

    for name, schema in SCHEMAS.items():
        columns = [field.split()[0] for field in schema.split(", ")]
        write_table(
            output_dir,
            name,
            [
                list(map(inject_extreme_value, columns, row))
                for row in read_table(source, name)
            ],
        )
    # Nearly every account now has outliers, so add some normal accounts to compare them against.
    write_table(
        output_dir,
        AMOUNT.name,
        [(f"plain {user}", *rest) for user, *rest in read_table(source, AMOUNT.name)],
    )


def generate_stored_rows(rng: random.Random, spec: TableSpec, size: int) -> list[tuple]:
    rows = (dict(zip(spec.columns, _random_fields(rng, spec))) for _ in range(size))
    return list(
        {
            tuple(row[column] for column in spec.key): tuple(row.values())
            for row in rows
        }.values()
    )


def records(rng: random.Random, spec: TableSpec, size: int) -> list[tuple]:
    """Generate out-of-order records that repeatedly update the same keys, with tied timestamps."""
    originals = [
        dict(zip(spec.columns, _random_fields(rng, spec))) for _ in range(size // 6)
    ]
    rows = []
    for index in rng.sample(range(size), size):
        corrected = rng.choice(originals) | {
            column: rng.choice(VALUES[column][-36:]) for column in spec.values
        }
        fields = [
            None if rng.random() < 0.004 else value for value in corrected.values()
        ]
        offset_hours = rng.choice([-1, 0, 0.5, 1, 1.5, 168, 359, 360, 700])
        rows.append(
            (FIRST_ID + index, rng.randrange(size // 25), at(offset_hours), *fields)
        )
    return rows


def generate_balance_responses(rng: random.Random, size: int) -> list[tuple]:
    rows = []
    for index in rng.sample(range(size), size):
        balance_info = {
            "currency": rng.choice(["CNY", "CNY", "USD", "", None]),
            "total_balance": rng.choice(
                ["12.30", "0.1", "0.3", "-2", "0.00", 0, 7.5, "", None, "n/a"]
            ),
        }
        payload = {
            "is_available": rng.choice([True, True, False, False, False, "true", None]),
            "balance_infos": rng.choice(
                [[balance_info]] * 6
                + [[balance_info, {"total_balance": "9"}], [], None]
            ),
        }
        body = rng.choice(
            [json.dumps(payload)] * 9 + [json.dumps(payload)[:-1], "<html>", None]
        )
        status = rng.choice([200] * 9 + [299, 300, None])
        rows.append(
            (
                FIRST_ID + index,
                rng.choice(USERS),
                at(-12 * rng.randrange(40, 90)),
                status,
                body,
            )
        )
    rows += rng.sample(rows, size // 5)
    return rng.sample(rows, len(rows))


def export_files(rng: random.Random, size: int) -> list[tuple]:
    rows = []
    for index in rng.sample(range(size), size):
        file_name = rng.choice(
            ["e.zip"] * 6
            + ["E.ZIP", "cost-1.csv", "AMOUNT-\u00e9 %.CSV", "cost-.csv", "e.zip.part"]
        )
        content = (
            _random_archive(rng)
            if file_name.lower().endswith(".zip")
            else _random_csv_file(rng, file_name)
        )
        rows.append(
            (
                FIRST_ID + index,
                rng.choice(["u1", "u2"]),
                file_name,
                at(rng.randrange(9)),
                content,
            )
        )
    return rows + [
        (index, *row[1:]) for index, row in enumerate(rng.choices(rows, k=size // 5))
    ]


def _random_fields(
    rng: random.Random, spec: TableSpec, null_rate: float = 0
) -> list[str | None]:
    return [
        None if rng.random() < null_rate else rng.choice(VALUES[column])
        for column in spec.columns
    ]


def _random_request(rng: random.Random, request_id: int) -> tuple:
    def choose_or_none(values: list) -> str | None:
        return rng.choice(values) if rng.random() < 0.4 else None

    return (
        request_id,
        rng.choice(
            [
                "/cost",
                "/cost/summary",
                "/cost/day",
                "/amount",
                "/amount/by-type",
                "/amount/cache-tokens",
                "/",
            ]
        ),
        choose_or_none(DAYS),
        choose_or_none(DAYS),
        rng.choice([None, *DAYS]),
        *(
            choose_or_none([*VALUES[name], "nobody"])
            for name in ("user_id", "model", "currency", "api_key_name", "type")
        ),
        rng.choice([None, "day", "month", "Month"]),
        choose_or_none(
            ["3", "0", "-7", "2000", "20rows", "all", " 15", "7.9", "9" * 30]
        ),
        choose_or_none(["1", "+2", "-4", "next", "5th", "499", "1200", "9" * 30]),
    )


def _random_archive(rng: random.Random) -> bytes:
    folders = [
        "",
        "",
        "e/",
        "e/",
        "E/",
        "e\\",
        "/e/",
        "a/",
        "b/",
        "b/",
        "b/deep/",
        "e/old/",
    ]
    file_names = [
        "cost-1.csv",
        "cost-1.csv",
        "COST-2.CSV",
        "amount-1.csv",
        "Amount-2.csv",
        "cost-.csv",
        "notes.txt",
    ]
    paths = [
        rng.choice(folders) + rng.choice(file_names) for _ in range(rng.randrange(12))
    ]
    paths += rng.choice([[]] * 20 + [["a..b/"], ["a..b.csv"], ["..\\x", "../y"]])
    content = make_archive(
        *((path, _random_csv_file(rng, path), rng.randrange(3)) for path in paths)
    )
    corrupted = (
        content[:60] + bytes(byte ^ 0xFF for byte in content[60:62]) + content[62:]
    )
    return rng.choice([content] * 25 + [content[:-9], corrupted, b""])


def _random_csv_file(rng: random.Random, file_name: str) -> bytes:
    columns = list((AMOUNT if "amount" in file_name.lower() else COST).columns)
    columns = rng.choice(
        [columns] * 6
        + [columns[::-1], columns[:-1], columns[1:], [*columns, "zone", "model"]]
    )
    lines = [columns]
    for _ in range(rng.randrange(5)):
        values = [
            rng.choice(VALUES.get(column, ["z"])[:12]) or "" for column in columns
        ]
        lines.append(
            rng.choice(
                [values] * 20
                + [values[:-1], values[:3], [*values, "surplus"], [], [" "]]
            )
        )
    line_ending = rng.choice(["\n", "\r\n"])
    text = line_ending.join(
        ",".join(_random_csv_field(rng, value) for value in line) for line in lines
    )
    text = (
        rng.choice(["", "", "\ufeff", "\n \n"])
        + text
        + rng.choice(["", line_ending] * 15 + ['"', '\nx"y', '\n"a"b'])
    )
    return rng.choice(
        [text.encode()] * 20 + [text.encode().replace(b"Base", b"\xff\xe2\x82"), b""]
    )


def _random_csv_field(rng: random.Random, value: str) -> str:
    if rng.random() < 0.2 or any(char in value for char in ',"\n'):
        value = '"' + value.replace('"', '""') + '"'
    return rng.choice([value] * 8 + [f" \t{value} "])


def _random_ticket(rng: random.Random, ticket_id: int) -> tuple:
    user, day, _, key_name, *_ = _random_fields(rng, AMOUNT)
    return (
        ticket_id,
        user,
        rng.choice([key_name, None]),
        day,
        at(),
        rng.choice(["confirmed", "dismissed", None]),
    )
