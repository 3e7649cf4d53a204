"""A small synthetic test dataset in which nearly every row is an edge case."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb

from rowtide.functions.instants import OPEN_END
from rowtide.jobs.datasets import SCHEMAS

TEXTS = [
    None,
    "",
    " ",
    "i",
    "I",
    "q",
    "Hz",
    "Émile",
    "łukasz ",
    " Zed",
    "Ωμέγα",
    "😀 Ltd",
    'a,"b"\nc',
    "x" * 20 + "  ",
    "y" * 26,
]
PHONES = [None, "", "1234567", "12345678", " 0555-1234567 ", "😀😀😀😀😀😀😀😀"]
BALANCES = [
    None,
    *map(
        Decimal,
        [
            "0",
            "-0.5",
            "-12.3456",
            "999.9999",
            "1000",
            "99999.99",
            "100000",
            "900000000000000",
        ],
    ),
]
ZIPS = [
    None,
    "",
    "01234",
    " 42 ",
    "+7",
    "-7",
    "12345.0",
    "X-1",
    "2147483647",
    "2147483648",
    "12\n",
    "\t3",
    "١٢٣",
    "1e3",
]
DOUBLES = [
    None,
    float("nan"),
    float("inf"),
    1e15,
    0.00005,
    -0.00005,
    1899.99,
    1900.0,
    4999.99995,
    5000.0,
]

# Boundary timestamps used by the jobs and both daylight saving transitions, plus one second either side.
INSTANTS = sorted(
    datetime.fromisoformat(text) + timedelta(seconds=offset)
    for text in [
        "2024-01-01 00:00:01",
        "2025-01-01",
        "2025-10-26 01:00",
        "2025-10-26 03:00",
        "2026-01-01",
        "2026-03-08 02:30",
        "2026-03-29 01:00",
        "2026-03-29 03:00",
        "2026-05-01",
        "2026-07-01",
        "2026-10-01",
        "2026-10-31 23:45",
        "2026-10-31 23:50",
        "2026-10-31 23:55",
    ]
    for offset in (-1, 0, 1)
)
FEED_INSTANTS = [
    datetime(2026, 10, 1),
    datetime(2026, 10, 31, 23, 50),
    datetime(2026, 11, 1, 1, 30),
    datetime(2026, 11, 4),
]
KEYS = [*range(24), 100_001, 100_002, 100_003]
UNITS = [2**60 + i for i in range(5)]


def write_edge_case_inputs(data_dir: Path, seed: int = 7, empty: bool = False) -> None:
    connection = duckdb.connect()
    for name, rows in _EdgeCaseGenerator(seed).tables().items():
        schema_ddl = SCHEMAS[name].replace("timestamp_ntz", "timestamp")
        schema_ddl = schema_ddl.replace(
            "array<struct<index_id: int, name: string>>",
            "struct(index_id int, name string)[]",
        )
        connection.execute(f"CREATE TABLE {name} ({schema_ddl})")
        if not empty:
            connection.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(rows[0]))})", rows
            )
        connection.execute(f"COPY {name} TO '{data_dir}/{name}.parquet'")


class _EdgeCaseGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        customers = self.timelines(self.customer)
        items = self.timelines(self.item)
        return {
            "customer_current": [row for row in customers if row[-1] == OPEN_END],
            "customer_history": self.with_copies(
                [row for row in customers if row[-1] != OPEN_END]
            ),
            "customer_feed": self.with_copies([self.change(i) for i in range(160)]),
            "production_line": [row for row in items if row[-1] == OPEN_END],
            "production_history": self.with_copies(
                [row for row in items if row[-1] != OPEN_END]
            ),
            "production_steps": self.with_copies([self.step(i) for i in range(200)]),
            "legacy_customers": self.with_copies(
                [self.legacy(INSTANTS, [OPEN_END]) for _ in range(30)]
            ),
            "legacy_history": [
                (
                    i,
                    *self.legacy(
                        [None, *INSTANTS[:20]],
                        [None, OPEN_END, datetime(2026, 11, 1), *INSTANTS],
                    ),
                )
                for i in range(150)
            ],
            "event_captures": [self.capture(i) for i in range(40)],
            "db_objects": [
                (
                    1,
                    "dbo",
                    "a]b",
                    2,
                    2,
                    [{"index_id": 0, "name": None}, {"index_id": 1, "name": "pk"}],
                ),
                (2, "his tory", "é", 1, 3, [{"index_id": 1, "name": "ix"}]),
                (3, "[x]", "circle", 1, 2, None),
                (4, "dbo", "dangling", 2, 99, []),
                (5, "dbo", "itself", 2, 5, []),
            ],
            "db_partitions": [
                (unit_id, *index_key)
                for unit_id, index_key in zip(
                    UNITS, [(1, 0), (1, 1), (2, 1), (2, 9), (77, 1)], strict=True
                )
            ],
            "role_members": [
                ("clerk_01", "A-H"),
                ("clerk_01", "A-H"),
                ("clerk_01", ""),
                ("b", "I-P"),
                ("b", "Q-Z"),
                ("b", "A-H"),
                ("root", "db_owner"),
                ("unknown", "Q-Z"),
            ],
            "customer": [
                (
                    key,
                    self.choice(TEXTS),
                    self.choice([None, 1, 2, 3]),
                    self.choice(DOUBLES),
                    self.choice([None, "A", "B" * 11]),
                )
                for key in range(80)
            ],
            "supplier": [
                (key, self.choice(TEXTS), None, balance)
                for key, balance in enumerate(DOUBLES)
            ],
            "orders": [
                (key, self.choice([None, -351, 0, 701]), self.choice([None, *INSTANTS]))
                for key in range(20)
            ],
            "events": [
                (
                    event_id,
                    datetime(2024, 1, self.randint(13, 16)),
                    self.key(),
                    self.choice([None, "error", "view"]),
                    self.choice(DOUBLES),
                )
                for event_id in range(80)
            ],
        }

    def timelines(self, make_values) -> list[tuple]:
        """Generate row versions with gaps, zero-length periods, no-op updates and deleted keys. Key 0 is a hot key."""
        rows = []
        for key in KEYS:
            bounds = sorted(
                self.choices(INSTANTS, k=90 if key == 0 else self.randint(1, 7))
            )
            values = make_values()
            for start, end in zip(bounds, [*bounds[1:], OPEN_END], strict=True):
                values = values if self.random() < 0.3 else make_values()
                if self.random() < 0.85:
                    rows.append((key, *values, start, end))
        return rows

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = [*rows, *self.choices(rows, k=len(rows) // 6)]
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def key(self) -> int | None:
        return 0 if self.random() < 0.35 else self.choice([None, 777, *KEYS])

    def feed_time(self, progress: float) -> datetime:
        """Return a timestamp that mostly increases with `progress` through the log, with ties and out-of-order values."""
        timestamp = (
            self.choice(FEED_INSTANTS)
            if self.random() < 0.1
            else FEED_INSTANTS[int(progress * len(FEED_INSTANTS))]
        )
        return timestamp + timedelta(
            seconds=self.choice([0, 0, 0.5, 0.999999, 1, 300, 300.5, 601])
        )

    def customer(self, nations=(0, 24, 40_000)) -> tuple:
        segment = self.choice([None, "HOUSEHOLD", "HOUSEHOLD ", "household"])
        role = self.choice([None, "", "A-H", "A-H", "I-P", "Q-Z"])
        name, address, email, comment = self.choices(TEXTS, k=4)
        return (
            segment,
            self.choice(nations),
            name,
            address,
            self.choice(PHONES),
            email,
            self.choice(BALANCES),
            comment,
            role,
        )

    def change(self, index: int) -> tuple:
        op = self.choice(["insert", "update", "update", "delete", "DELETE"])
        values = (
            (None,) * 9 if op == "delete" else self.customer(nations=[None, *range(8)])
        )
        login = self.choice([None, "svc_billing", "clerk_01", "CLERK_01", "b", "root"])
        old_key = self.choice(KEYS) if self.random() < 0.12 else None
        return (
            index * 10,
            index // 3 + self.randint(0, 2),
            self.feed_time(index / 160),
            login,
            op,
            self.key(),
            old_key,
            *values,
        )

    def item(self) -> tuple:
        order_date = self.choice([None, date(2025, 6, 30), date(2025, 7, 1)])
        return (
            order_date,
            self.choice([None, -3, 4]),
            self.key(),
            self.choice([0, 0, 1, 2, 3, 100, 700, 701]),
        )

    def step(self, index: int) -> tuple:
        return (
            index * 10,
            self.key(),
            self.feed_time(index / 200),
            self.choice([None, 1, 2]),
        )

    def legacy(self, start_times, end_times) -> tuple:
        name, street, city, email = self.choices(TEXTS, k=4)
        return (
            self.key(),
            name,
            street,
            self.choice(ZIPS),
            city,
            self.choice(PHONES),
            email,
            self.choice(start_times),
            self.choice(end_times),
        )

    def capture(self, capture_id: int) -> tuple:
        """Generate a capture from a small event pool, so captures overlap. Some documents are deliberately malformed."""
        events = "\n".join(
            _EdgeCaseGenerator(self.randrange(150)).event()
            for _ in range(self.randint(0, 25))
        )
        valid_xml = f"<RingBufferTarget>{events}</RingBufferTarget>"
        edge_cases = [
            None,
            "",
            valid_xml[:-5],
            valid_xml + "<x/>",
            f"<Other>{events}</Other>",
            f'<?xml version="1.0"?>\n<!-- c -->{valid_xml}\n',
        ]
        document = (
            edge_cases[capture_id // 2]
            if capture_id < 2 * len(edge_cases)
            else valid_xml
        )
        session = (
            "night/watch"
            if capture_id == 39
            else ["monitor_locks", "monitor_page_splits"][capture_id % 2]
        )
        return (
            capture_id,
            session,
            "event_file" if capture_id == 38 else "ring_buffer",
            FEED_INSTANTS[-1],
            document,
        )

    def event(self) -> str:
        name = self.choice(
            [
                "lock_acquired",
                "lock_acquired",
                "lock_released",
                "sql_batch_completed",
                "page_split",
                "page_split",
            ]
        )
        timestamp = self.choice(
            [
                "n/a",
                *(
                    f"2026-03-0{day}T02:30:0{second}.{second}25Z"
                    for day in (8, 9)
                    for second in range(4)
                ),
            ]
        )
        numbers = [
            "",
            "n/a",
            "0",
            "1",
            "2",
            "9",
            "-2147483648",
            "2147483647",
            "2147483648",
        ]
        values_by_field = {
            ("resource_type", "text"): ["KEY"],
            ("mode", "text"): ["X", "X", " X", ""],
            ("object_id", "value"): numbers[:6],
            ("associated_object_id", "value"): ["", "0x1", *map(str, UNITS)],
            ("batch_text", "value"): [
                " <![CDATA[<event name='no'/>]]> ",
                *(escape(text) for text in TEXTS[1:]),
            ],
            ("splitOperation", "text"): ["SPLIT_FOR_INSERT", ""],
            **{
                (field, "value"): numbers
                for field in ("database_id", "file_id", "page_id", "new_page_page_id")
            },
        }
        fields = [
            f'<data name="{field}"><{child_tag}>{self.choice(values)}</{child_tag}></data>'
            for (field, child_tag), values in values_by_field.items()
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, 1, 2]))
        ]
        activity_id = (
            self.choice("AB") * 36
            + "-"
            + self.choice(["", "x", *map(str, range(8, 13))])
        )
        if self.random() < 0.9:
            fields.append(
                f'<action name="attach_activity_id"><value>{activity_id}</value></action>'
            )
        return f'<event name="{name}" timestamp="{timestamp}">{"".join(self.sample(fields, len(fields)))}</event>'
