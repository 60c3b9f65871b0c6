"""Synthetic edge-case dataset: nulls, duplicates, ties, boundary timestamps, hot keys and corrupted payloads."""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import create_arrow_table, parse_utc, to_json
from tillflow import schemas
from tillflow.feeds import EMPLOYEES, EXPENSES, FEEDS, REGIONS, SALES, Feed

# Boundary timestamps used by the queries: input cutoffs, payroll dates and the starts of weeks, months and seasons.
ARCHIVE_ANCHORS = (
    *(
        "2025-09-01",
        "2025-09-20",
        "2025-09-30",
        "2025-10-01",
        "2025-10-01 14:30",
        "2025-10-02",
        "2025-10-15",
    ),
    *(
        "2025-10-30",
        "2025-11-01",
        "2025-11-01 14:30",
        "2025-11-03",
        "2025-11-15",
        "2025-11-24",
        "2025-12-01",
    ),
    *("2025-12-08", "2025-12-12", "2025-12-15", "2025-12-19", "2025-12-21"),
)
TOPIC_ANCHORS = (
    "2025-12-23",
    "2025-12-29",
    "2025-12-29 14:00",
    "2026-01-01",
    "2026-01-05",
    "2026-01-05 14:00",
)

LABELS = (
    "Logistics",
    " logistics ",
    "COMMISSION",
    "commission",
    "Salary",
    " salary",
    "\tSalary",
    "",
    " ",
    "é-mail  x",
)
ROLES = (
    "Sales Associate",
    "sales associate ",
    "Senior Manager",
    "Team LEAD",
    "Specialist",
    "Porter",
)
DEPARTMENTS = ("Sales", "SALES", "sales ", "Support", "", "unassigned")
CITIES = ("oakton", "NEW  oakton", " saint-émile ", "o'hara bay")


def write_dataset(output_dir: Path, size: int, seed: int = 0) -> str:
    """Write all tables, with about ``size`` rows in each large table, and return the output directory."""
    generator = _DatasetGenerator(random.Random(seed), size)

    def write_table(
        table_name: str, schema: schemas.ColumnTypes, rows: Sequence[dict | tuple]
    ) -> None:
        column_names = [
            f"{name}_image" if name in ("before", "after") else name for name in schema
        ]
        pq.write_table(
            create_arrow_table(schema, rows if size else []).rename_columns(
                column_names
            ),
            output_dir / f"{table_name}.parquet",
        )

    for feed in FEEDS:
        count = 12 if feed is REGIONS else size
        write_table(
            feed.archive, feed.payload, generator.events(feed, count, ARCHIVE_ANCHORS)
        )
        write_table(
            f"{feed.entity}_topic",
            schemas.MESSAGE_SCHEMA,
            generator.messages(feed, count),
        )
    write_table(
        "product_prices",
        schemas.PRODUCT_PRICE_SCHEMA,
        [(product_id, 50 * product_id) for product_id in (0, 1, 2, 3, 4, 90, 91)],
    )
    counters = [
        ("sales", 7),
        ("sales", 2**40),
        ("Expenses", 5),
        ("employees", -3),
        ("vouchers", 1),
    ]
    write_table(
        "state_store",
        schemas.ID_COUNTER_SCHEMA,
        [(*counter, parse_utc("2025-08-01")) for counter in counters],
    )
    write_table("job_runs", schemas.JOB_RUN_SCHEMA, generator.job_runs())
    return str(output_dir)


class _DatasetGenerator:
    def __init__(self, rng: random.Random, size: int) -> None:
        self.rng = rng
        self.size = size

    def events(self, feed: Feed, count: int, anchors: Sequence[str]) -> list[dict]:
        generate_fields = {
            SALES: self._sale,
            EXPENSES: self._expense,
            EMPLOYEES: self._change,
            REGIONS: self._region,
        }[feed]
        rows = []
        for _ in range(count):
            ingestion_time = self._time(anchors)
            delay = timedelta(
                minutes=self.rng.choice(
                    [0, 0, 0, 0, -30, 30, 120, 150, 1440, 30 * 1440]
                )
            )
            timestamps = {
                "event_time": self._one_of([ingestion_time - delay]),
                "ingestion_time": ingestion_time,
            }
            event = (
                {"event_id": f"{self.rng.getrandbits(64):016x}"}
                | generate_fields()
                | timestamps
            )
            rows += [event] * self.rng.choice([1] * 10 + [2, 3])
        self.rng.shuffle(rows)
        return rows

    def messages(self, feed: Feed, count: int) -> list[tuple]:
        """Generate topic messages. Partition 1 starts just below offset 2**16 so that offset gaps span that boundary."""
        offsets, rows = [0, 2**16 - 40], []
        for event in self.events(feed, count, TOPIC_ANCHORS):
            partition = self.rng.randrange(2)
            payload = self._payload(event)
            offsets[partition] += self.rng.choice([1] * 20 + [2, 30, 2**17])
            key = str(event[feed.key]).encode()
            value = None if payload is None else payload.encode()
            rows.append(
                (
                    key,
                    value,
                    feed.topic("prod"),
                    partition,
                    offsets[partition],
                    event["ingestion_time"],
                )
            )
        return rows

    def job_runs(self) -> list[tuple]:
        start_times = [
            str(int(self._time(TOPIC_ANCHORS[1:-1]).timestamp() * 1000))
            for _ in range(20)
        ]
        start_times += [
            start_times[0],
            f"00{start_times[1]}",
            "",
            "soon",
            "-5",
            f"{start_times[2]} ",
        ]
        return [
            (1000 - i, 7, "refine", start_time)
            for i, start_time in enumerate(start_times)
        ]

    def _sale(self) -> dict:
        product_fields = {
            "product_id": self._one_of(range(1, 7)),
            "quantity": self._one_of([0, 1, 1, 1, 6]),
        }
        amount = self._one_of([100] * 6 + [250, 333, 7000, 2**33, 0, -100, -250])
        return {
            "sales_id": self._fact_id(),
            **self._owner(),
            **product_fields,
            "sales_amount": amount,
        }

    def _expense(self) -> dict:
        amount = self._one_of([*range(900, 1100, 5), 0, -20, 1, 30_000, 2**35])
        expense_type = self._one_of(LABELS)
        return {
            "expense_id": self._fact_id(),
            **self._owner(),
            "expense_type": expense_type,
            "expense_amount": amount,
        }

    def _change(self) -> dict:
        images = {side: self._one_of([self._image()]) for side in ("before", "after")}
        operation = self._one_of([*"IIIUUUUUDD", "u", " U", "R", ""])
        return {
            "employee_id": self._owner()["employee_id"],
            **images,
            "operation": operation,
        }

    def _image(self) -> dict:
        return {
            "employee_name": self._one_of(['Zoë "Z" Example', "A\\B 😀"]),
            "role": self._one_of(ROLES),
            "department": self._one_of(DEPARTMENTS),
            "region_id": self._one_of(range(1, 9)),
            "joining_date": self._one_of(
                [date(2019, 2, 28), date(2024, 2, 29), date(2026, 6, 1)]
            ),
            "salary": self._one_of([0, -13, 50_000, 80_000, 80_001, 123_457]),
        }

    def _region(self) -> dict:
        return {
            "region_id": self._one_of(range(1, 7)),
            "region_name": self._one_of(CITIES),
            "operation": "U",
        }

    def _fact_id(self) -> int | None:
        return self._hot_or_one_of(range(2**33, 2**33 + self.size + 1))

    def _owner(self) -> dict:
        return {
            "employee_id": self._hot_or_one_of(range(1, 120)),
            "region_id": self._hot_or_one_of(range(1, 9)),
        }

    def _payload(self, event: dict) -> str | None:
        valid_json = to_json(
            event,
            ensure_ascii=self.rng.random() < 0.5,
            sort_keys=self.rng.random() < 0.5,
        )
        field = self.rng.choice(list(event))
        wrong_type_json = to_json(
            event | {field: 17 if isinstance(event[field], str) else "17"}
        )
        extra_field_json = to_json(
            {name: value for name, value in event.items() if value is not None}
            | {"channel": None}
        )
        corrupted_payloads = [
            None,
            "",
            "not json",
            valid_json[:-9],
            f"{valid_json} x",
            f"[{valid_json}]",
        ]
        return self.rng.choice(
            [valid_json] * 40
            + [extra_field_json] * 6
            + [wrong_type_json] * 3
            + corrupted_payloads
        )

    def _time(self, anchors: Sequence[str]) -> datetime:
        jitter = timedelta(
            minutes=30 * self.rng.randint(-6, 6),
            microseconds=self.rng.choice([0, 0, 0, -1, 1, 1000]),
        )
        return parse_utc(self.rng.choice(anchors)) + jitter

    def _hot_or_one_of(self, choices: Sequence) -> object:
        return choices[0] if self.rng.random() < 1 / 3 else self._one_of(choices)

    def _one_of(self, choices: Sequence) -> object:
        """Return a random choice, or ``None`` with 6% probability."""
        return None if self.rng.random() < 0.06 else self.rng.choice(choices)
