"""Generate small versions of all nine tables with many edge cases. All data, including corrupt lines, is synthetic.

Keys have low cardinality so that duplicates, ties, shared email addresses and chains of events occur frequently.
"""

import hashlib
import json
import random
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_FEED_SCHEMA = {"source_file": _TEXT, "line_no": _LONG, "line_text": _TEXT}
_SCHEMAS = {
    "customer_feed": _FEED_SCHEMA,
    "product_feed": _FEED_SCHEMA,
    "transaction_feed": _FEED_SCHEMA,
    "erasure_feed": _FEED_SCHEMA,
    "topic_log": {
        "topic": _TEXT,
        "msg_partition": _LONG,
        "msg_offset": _LONG,
        "msg_time": _TIME,
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
    },
    "stored_customers": {
        **dict.fromkeys(
            ["id", "first_name", "last_name", "email", "other_fields"], _TEXT
        ),
        "anonymized": pa.bool_(),
        "anonymized_at": _TIME,
    },
    "stored_products": {
        **dict.fromkeys(["sku", "name", "category"], _TEXT),
        "price": pa.decimal128(18, 6),
        "popularity": pa.float64(),
        "description": _TEXT,
    },
    "run_events": {
        "event_id": _LONG,
        "event_time": _TIME,
        **dict.fromkeys(["worker", "dataset", "operation"], _TEXT),
        "feed_date": pa.date32(),
        "feed_hour": pa.int32(),
        "status": _TEXT,
        "records": _LONG,
        "duration_s": pa.float64(),
    },
    "metric_scrapes": {
        "process_name": _TEXT,
        "scraped_at": _TIME,
        **dict.fromkeys(["metric", "dataset", "operation", "status", "le"], _TEXT),
        "sample_value": _LONG,
    },
}

_START_TIME = datetime(2024, 2, 27, tzinfo=UTC)
_FOLDERS = [
    *[
        f"date=2024-02-{day}/hour={hour}"
        for day in (26, 27, 28)
        for hour in ("7", "07", "12", "0")
    ],
    "date=2024-03-02/hour=23",
    "late/date=2024-02-28/hour=07/date=2020-01-01",
    "date=2024-02-27\\hour=12",
    "a b+c%20/date=2024-02-28/hour=12",
    "date=2024-02-30/hour=01",
    "date=2024-02-27/hour=24",
    "date=2024-02-27/hour=",
    "update=2024-02-27/hour=03",
]
_MALFORMED_LINES = [
    "",
    " \t",
    "null",
    "17",
    '"text"',
    '[{"id": "c1"}]',
    '{"id": "c1"',
    '{"id": "c1",}',
    "{'id': 'c1'}",
    '{"id": "c1"} x',
    '{"id": "c1"}]',
    '{"id": "c1"},{"id": "c2"}',
    '{"id": NaN}',
]
_EMPTY_VALUES = ["null", '""', "0", "0.0", "false", "[]", "{}"]
_NON_EMPTY_EDGE_VALUES = [
    '" "',
    '"0"',
    '"false"',
    '"[]"',
    "true",
    "[0]",
    '{"a":1}',
    "7.0",
    "7.5",
]
_EDGE_CASE_AMOUNTS = [
    '" 2.5 "',
    '"2,5"',
    '"+2"',
    '"02"',
    '".5"',
    '"NaN"',
    "25e-1",
    "-2",
    "1e12",
    "1e-9",
    "0.0000005",
    '"1E1"',
]

_IDS = [*[f"c{i}" for i in range(40)], "7", "C1", "c1 ", "é", "😀", "～", "unknown"]
_SKUS = [*[f"s{i}" for i in range(9)], "7", "S1", "unknown"]


def pseudonym(customer_id: str) -> str:
    return f"anon_{hashlib.sha256(customer_id.encode()).hexdigest()[:8]}@example.com"


_EMAILS = [
    *[f"p{i}@mail.test" for i in range(160)],
    *["shared@mail.test"] * 20,
    *[
        "P1@mail.test",
        " p2@mail.test",
        "p3@mail.test\n",
        "p4@mail.test\r",
        "é@mail.test",
        "invalid-email",
    ]
    * 2,
    *map(pseudonym, _IDS[:20]),
]


class _JsonLineGenerator:
    """Generate random JSON lines as raw strings to allow duplicate keys and preserve number formatting."""

    def __init__(self, rng: random.Random):
        self.rng = rng

    def value(self, pool, edge_case_rate: float = 0.12) -> str:
        if self.rng.random() < edge_case_rate:
            return self.rng.choice([*_EMPTY_VALUES, *_NON_EMPTY_EDGE_VALUES, "7"])
        return json.dumps(self.rng.choice(pool), ensure_ascii=self.rng.random() < 0.5)

    def amount(self, pool) -> str:
        return (
            self.rng.choice(_EDGE_CASE_AMOUNTS)
            if self.rng.random() < 0.08
            else self.value(pool, 0.08)
        )

    def object(self, *fields: tuple[str, float, str]) -> str:
        members = [
            f'"{name}": {value}'
            for name, probability, value in fields
            if self.rng.random() < probability
        ]
        self.rng.shuffle(members)
        return "{" + ", ".join(members) + "}"

    def line(self, dataset: str, *extra_fields: tuple[str, float, str]) -> str:
        if self.rng.random() < 0.06:
            return self.rng.choice(_MALFORMED_LINES)
        generators = {
            "customers": self.customer,
            "products": self.product,
            "transactions": self.sale,
        }
        reserved_fields = [
            (name, 0.02, '["sent"]')
            for name in ("_errors", "_warnings", "_line_no", "_msg_offset")
        ]
        fields = [
            *generators.get(dataset, self.request)(),
            ("Note", 0.1, '{"x": 1, "x": "\\"}"}'),
            *reserved_fields,
            *extra_fields,
        ]
        return (
            self.rng.choice(["", "", " "])
            + self.object(*fields)
            + self.rng.choice(["", "", "\t\r"])
        )

    def customer(self) -> list:
        return [
            ("id", 0.95, self.value(_IDS)),
            ("id", 0.05, self.value(_IDS)),
            ("first_name", 0.97, self.value(["Ida", "IDA ", "Åsa"], 0.05)),
            ("last_name", 0.97, self.value(["Voss", "voss"], 0.05)),
            ("email", 0.95, self.value(_EMAILS)),
            ("_anonymized", 0.03, "true"),
        ]

    def product(self) -> list:
        return [
            ("sku", 0.95, self.value(_SKUS)),
            ("name", 0.95, self.value(["Steel kettle", "Garden hose"], 0.05)),
            ("price", 0.95, self.amount([2.5, 2.5, "2.50", 5, 2.505])),
            ("category", 0.9, self.value(["kitchen", "garden", "unknown"], 0.08)),
            ("popularity", 0.95, self.amount([1.5, 3])),
        ]

    def request(self) -> list:
        if self.rng.random() < 0.05:
            return [("customer-id", 1, '""'), ("email", 1, '"invalid-email"')]
        return [
            ("customer-id", 0.4, self.value([*_IDS[::3], "C3 ", "nobody"])),
            ("email", 0.7, self.value(_EMAILS)),
        ]

    def basket(self) -> str:
        if self.rng.random() < 0.15:
            return self.value(["[{}]"], 0.9)
        return f"[{', '.join(self.item() for _ in range(self.rng.randint(1, 5)))}]"

    def item(self) -> str:
        if self.rng.random() < 0.06:
            return self.value(["item"], 0.9)
        return self.object(
            ("sku", 0.8, self.value(_SKUS)),
            ("product_id", 0.4, self.value(_SKUS)),
            ("quantity", 0.8, self.amount([2, 2, 1, 0.333333])),
            ("price", 0.8, self.amount([2.5, "2.4999999999999996"])),
            ("total", 0.7, self.amount([5, "5.01"])),
        )

    def sale(self) -> list:
        flat_field_rate = 0.97 if self.rng.random() < 0.4 else 0.4
        transaction_ids = [f"t{i}" for i in range(300)]
        purchases = self.object(
            ("products", 0.9, self.basket()),
            ("total_cost", 0.8, self.amount([5, 10.01, "15"])),
        )
        return [
            ("transaction_id", flat_field_rate, self.value(transaction_ids, 0.05)),
            ("customer_id", flat_field_rate, self.value(_IDS, 0.05)),
            ("sku", flat_field_rate, self.value([*_SKUS, "unlisted"], 0.05)),
            ("quantity", flat_field_rate, self.amount([2, 2, 1])),
            (
                "total_cost",
                flat_field_rate,
                self.amount([5, 5, 5.01, 5.02, "4.99", 2.5]),
            ),
            ("id", 0.4, self.value(transaction_ids)),
            ("order_id", 0.4, self.value(transaction_ids)),
            ("paid", 0.3, self.value(["yes"])),
            ("customer", 0.3, self.object(("id", 0.8, self.value(_IDS)))),
            ("customer", 0.1, self.value(_IDS)),
            ("user_id", 0.3, self.value(_IDS)),
            ("username", 0.3, self.value(_IDS)),
            ("price", 0.4, self.amount([2.5, 5])),
            ("purchases", 0.4, purchases),
            ("purchases", 0.06, self.value(["products"], 0.9)),
            ("items", 0.4, self.basket()),
        ]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    generator = _JsonLineGenerator(rng)
    stored_ids = [*rng.sample(_IDS, 25), "", *[f"old{i}" for i in range(25)]]
    return {
        "customer_feed": _generate_feed(generator, "customers", 200),
        "product_feed": [
            row
            for row in _generate_feed(generator, "products", 300)
            if "02-27" not in row[0]
        ],
        "transaction_feed": _generate_feed(generator, "transactions", 800),
        "erasure_feed": _generate_feed(generator, "erasure-requests", 120),
        "topic_log": _generate_deliveries(generator),
        "stored_customers": [
            _generate_stored_customer(rng, customer_id) for customer_id in stored_ids
        ],
        "stored_products": [
            (
                sku,
                None,
                rng.choice(["kitchen", None]),
                rng.choice([Decimal("2.5"), Decimal(-1), None]),
                None,
                None,
            )
            for sku in rng.sample(_SKUS, 8)
        ],
        "run_events": _generate_run_events(rng),
        "metric_scrapes": _generate_scrapes(rng),
    }


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all nine tables as Parquet files. Tables missing from `tables` are written empty."""
    for name, columns in _SCHEMAS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _generate_feed(
    generator: _JsonLineGenerator, dataset: str, num_rows: int
) -> list[tuple]:
    rng = generator.rng
    last_line_no = Counter()
    rows = []
    for partition_dir in rng.choices(
        _FOLDERS, [rng.choice([1, 8, 8]) for _ in _FOLDERS], k=num_rows
    ):
        last_line_no[partition_dir] += rng.choice([1, 1, 2, 250_000])
        rows.append(
            (
                f"input/{partition_dir}/{dataset}.json.gz",
                last_line_no[partition_dir],
                generator.line(dataset),
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_stored_customer(rng: random.Random, customer_id: str) -> tuple:
    email = rng.choice([*_EMAILS, "", None, pseudonym(customer_id)])
    other_fields = rng.choice([None, "{}", '{"notes": "call first", "opt_in": false}'])
    return (
        customer_id,
        rng.choice(["Ida", "", None]),
        "Voss",
        email,
        other_fields,
        rng.choice([None, None, False, True]),
        None,
    )


def _generate_deliveries(generator: _JsonLineGenerator) -> list[tuple]:
    rng = generator.rng
    last_offset = Counter()
    rows = []
    for topic in rng.choices(
        ["customers", "products", "transactions", "erasure-requests", "returns"],
        [3, 2, 8, 2, 1],
        k=600,
    ):
        partition = rng.randrange(2)
        last_offset[topic, partition] += rng.choice([1, 1, 1, 3, 400_000])
        sent_at = _START_TIME + timedelta(
            hours=rng.randrange(60), microseconds=rng.choice([0, 0, 1, 999_999])
        )
        source_field = (
            "_source_file",
            0.95,
            generator.value(
                [f"edge/{partition_dir}/{topic}.json.gz" for partition_dir in _FOLDERS],
                0.05,
            ),
        )
        value = rng.choices(
            [generator.line(topic, source_field).encode(), None, b'{"id": "\xff"}'],
            [30, 1, 1],
        )[0]
        rows.append(
            (
                topic,
                partition,
                last_offset[topic, partition],
                sent_at,
                rng.choice([b"k", b"\xfe", None]),
                value,
            )
        )
    return rows + rng.choices(rows, k=60)


def _generate_run_events(rng: random.Random) -> list[tuple]:
    durations = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        0.0,
        -1.5,
        0.25,
        0.25,
        0.2501,
        1e-9,
    ]
    rows = [
        (
            event_id,
            _START_TIME
            + timedelta(
                minutes=5 * rng.randrange(100), microseconds=rng.choice([0, 0, 1, -1])
            ),
            rng.choice(["w1", "W1", "w2", "", None]),
            rng.choice(["customers", "unknown", None]),
            rng.choice(["process", "erase"]),
            rng.choice([date(2024, 2, 27), date(2024, 2, 28), None]),
            rng.choice([0, 7, 23, None]),
            rng.choice(
                [
                    "valid",
                    "valid",
                    "valid",
                    "produced",
                    "invalid",
                    "failed",
                    "error",
                    "Valid",
                ]
            ),
            rng.choice([0, 10, 90, 250, None]),
            rng.choice([*durations, *(rng.expovariate(1) for _ in range(10))]),
        )
        for event_id in range(500)
    ]
    zero_variance_cases = [
        ("fixed size", 5, 1.0),
        ("fixed size", 5, 2.0),
        ("fixed time", 1, 0.1),
        ("fixed time", 2, 0.1),
    ]
    for event_id, (operation, records, duration) in enumerate(zero_variance_cases, 500):
        rows.append(
            (
                event_id,
                _START_TIME,
                None,
                None,
                operation,
                None,
                None,
                "valid",
                records,
                duration,
            )
        )
    return rows + rng.choices(rows, k=40)


def _generate_scrapes(rng: random.Random) -> list[tuple]:
    series = [
        ("records_processed_total", status, None)
        for status in ("valid", "unknown", None)
    ]
    series += [
        ("processing_time_seconds_bucket", None, le)
        for le in ("0.5", "1", "1.0", "2.5", "+Inf", "fast", None)
    ]
    return [
        (
            process,
            _START_TIME + timedelta(seconds=rng.randrange(-900, 900, 30)),
            metric,
            dataset,
            None,
            status,
            le,
            value,
        )
        for process in ("a", "b")
        for dataset in ("customers", None)
        for metric, status, le in series
        for value in rng.choices([None, 0, *range(60)], k=25)
    ]
