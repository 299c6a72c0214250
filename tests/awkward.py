"""Generators for small random tables of edge cases. All values, including the malformed ones, are synthetic.

Values are sampled from short lists, so ties, duplicates and exact boundary values are common.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from cargoloom.operators.exports import ORDER_HEADERS
from cargoloom.schemas import DELIVERY_STATUSES, ORDER_FIELDS
from tests.builders import TICK, at, export_file, payload, raw_message

# U+FF5E sorts before the package emoji (U+1F4E6) by code point, but after it in UTF-16.
CITIES = [
    "Avel",
    "Avel",
    "Avel",
    "avel",
    "Avel ",
    "Bréa",
    "Bréa",
    "～",
    "📦" * 100,
    "x" * 101,
    "nan",
    "",
    None,
]
MODES = [
    "Standard Class",
    "Standard Class",
    "First Class",
    "First Class",
    "Same Day",
    "m" * 51,
    "unknown",
    "",
    None,
]
AMOUNTS = [
    10.0,
    10.0,
    0.1,
    0.2,
    19.99,
    2.675,
    -10.0,
    0.0,
    -0.0,
    math.nan,
    math.inf,
    -math.inf,
    None,
]
DATES = [
    *["1/31/2023 0:00", "2/1/2023 23:59", "02/03/2023 09:05"] * 3,
    *["4/2/2023 2:30", "10/1/2023 2:30", "12/31/2022 23:59"] * 3,
    *[
        "2/30/2023 1:00",
        "1/1/2023 24:00",
        "1/1/23 1:00",
        " 1/1/2023 1:00",
        "1/1/2023 1:00\n",
        "nan",
        None,
    ],
]
EVENT_VALUES = {
    "shipment_id": [
        "1",
        "1",
        "2",
        "3",
        "10",
        "01",
        "nan",
        "",
        "i" * 101,
        None,
        *map(str, range(20, 50)),
    ],
    "order_id": ["1", "1", "2", "3", "01", "nan", "", None, *map(str, range(20, 50))],
    "order_date": DATES,
    "shipping_date": DATES,
    "product_name": ["Lamp", 'Tab\t"quote"\\\n', "", "nan", None],
    "category_name": [
        "Toys",
        "Toys",
        "toys",
        "c" * 151,
        "",
        None,
        *[f"Shelf {number}" for number in range(22)],
    ],
    "product_price": AMOUNTS,
    "order_item_quantity": [1, 1, 2, 0, -3, 2**31 - 1, None],
    "customer_fname": ["Ixa", "n" * 200, "n" * 201, None],
    "customer_city": CITIES,
    "customer_state": ["North", "North", "South", "s" * 101, None],
    "customer_country": ["Orn", None],
    "shipping_mode": MODES,
    "order_city": CITIES,
    "order_country": ["Orn", "Pell", None],
    "days_for_shipment_scheduled": [0, 2, 4, -(2**31), None],
    "days_for_shipping_real": [0, 1, 2, 2, 4, 5, 9, -1, None],
    "delivery_status": [
        *DELIVERY_STATUSES,
        "shipping on time",
        "Shipping on time ",
        "d" * 51,
        None,
    ],
    "late_delivery_risk": [0, 0, 1, 1, 1, 2, -1, None],
    "sales": AMOUNTS,
    "order_item_discount": AMOUNTS,
    "order_item_profit_ratio": [0.25, -0.5, 0.0, math.nan, None],
}
BAD_PAYLOADS = [
    *[
        None,
        b"",
        b"  ",
        b"hello",
        b"null",
        b"42",
        b'"text"',
        b"[1, 2]",
        b'[{"sales": 1}]',
    ],
    *[b'{"sales": 1', b'{"sales": 1} x', b'{"sales": "2.5"}', b'{"sales": "NaN"}'],
    *[b'{"sales": true, "order_item_quantity": 1.0}', b'{"product_price": [1]}'],
    *[
        b'{"late_delivery_risk": 2147483648}',
        b'{"late_delivery_risk": NaN}',
        b'{"days_for_shipping_real": ""}',
    ],
]
UNUSUAL_VALID_PAYLOADS = [
    b"{}",
    b' {"shipment_id": 10, "late_delivery_risk": 1}\n',
    b'{"Sales": "x", "extra": {"sales": "x"}}',
]
CELLS = {
    "string": [
        "Standard Class",
        "First Class",
        "a,b",
        'say "hi"',
        " padded ",
        "007",
        "Bréa",
        "back\\slash",
        "",
    ],
    "bigint": [*map(str, range(1, 60)), "+7", "9223372036854775808", "tbd", ""],
    "int": [
        *["0", "1", "3", "-2", "2.9", "-0.5"] * 6,
        "2147483648",
        "1e3",
        "two",
        " 1",
        "",
        "",
    ],
    "double": [
        *["1.5", "20", "-0.25", "+3.0", ""] * 8,
        "1,5",
        "$3",
        "NaN",
        "1e3",
        "9" * 400,
    ],
    "timestamp": [
        "9/1/2024 2:50",
        "10/6/2024 2:30",
        "2/30/2024 1:00",
        "31.01.2023",
        "",
    ],
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = [
        {name: rng.choice(choices) for name, choices in EVENT_VALUES.items()}
        for _ in range(500)
    ]
    return {
        "shipments": _make_shipments(rng, events),
        "shipment_topic": _make_messages(rng, events[:120]),
        "export_lines": _make_export_lines(rng),
        "order_lines": _make_order_lines(rng),
    }


def _random_sender_time(rng: random.Random, arrival: datetime) -> str | None:
    delay_minutes = rng.choice([0, 0, 5, 60, 120, 120, 300, -1, -1])
    delay = timedelta(minutes=delay_minutes) + rng.choice([-1, 0, 0, 1]) * TICK
    return rng.choice(
        [
            *[(arrival - delay).isoformat()] * 12,
            "2025-02-30T00:00:00",
            "2025-03-20 10:00:00",
            "",
            None,
        ]
    )


def _make_shipments(rng: random.Random, events: list[dict]) -> list[dict]:
    batch_times = [
        at(hours=1) - TICK,
        at(hours=1),
        at(minutes=100),
        at(hours=13.75),
        at(days=1) - TICK,
        at(days=1),
    ]
    rows = []
    for record_id in rng.sample(range(-50, 5000), 1500):
        batch_time = rng.choice(batch_times)
        event_time = rng.choice([None, _random_sender_time(rng, batch_time)])
        rows.append(
            {
                **rng.choice(events),
                "event_timestamp": event_time,
                "record_id": record_id,
                "inserted_at": batch_time,
            }
        )
    return rows


def _make_messages(rng: random.Random, events: list[dict]) -> list[dict]:
    offsets = {
        ("shipments", 0): 2**32 - 40,
        ("shipments", 1): -1,
        ("returns", 0): 2**17 - 30,
    }
    rows = []
    for _ in range(900):
        topic, partition = topic_partition = rng.choice(list(offsets))
        offsets[topic_partition] += rng.choice([*[1] * 30, 2, 64, 300_000])
        arrival = at(days=rng.choice([0, 1, 2, 4]), minutes=30 * rng.randrange(12))
        arrival += rng.choice([0, 0, 0, 1]) * TICK
        valid_payload = payload(
            **rng.choice(events), event_timestamp=_random_sender_time(rng, arrival)
        )
        raw_value = rng.choice(
            rng.choice(
                [
                    *[[valid_payload]] * 12,
                    BAD_PAYLOADS,
                    BAD_PAYLOADS,
                    UNUSUAL_VALID_PAYLOADS,
                ]
            )
        )
        message = {
            **raw_message(offsets[topic_partition], raw_value, arrival, partition),
            "topic": topic,
        }
        rows += [message] * rng.choice([1, 1, 1, 2, 3])
    rng.shuffle(rows)
    return rows


def _make_export_lines(rng: random.Random) -> list[dict]:
    def format_csv_line(cells: list[str], quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(cells)
        return buffer.getvalue()

    rows = export_file("header_only.csv", "Order Id") + export_file(
        "blank_header.csv", "", "1,2", ""
    )
    for file_index in range(6):
        fields = rng.sample(list(ORDER_FIELDS), rng.choice([52, 52, 45, 20]))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        header_formatters = [str.title, str.upper, " {}  ".format]
        header = [
            rng.choice(header_formatters)(ORDER_HEADERS[name]) for name in fields
        ] + ["Gift Note"]
        lines = [format_csv_line(header, quoting)]
        for _ in range(50):
            cells = [rng.choice(CELLS[ORDER_FIELDS[name]]) for name in fields] + [""]
            cells = rng.choice(
                [*[cells] * 14, [*cells, ""], cells[:-1], cells[:7], header]
            )
            lines += rng.choice(
                [
                    *[[format_csv_line(cells, quoting)]] * 10,
                    [format_csv_line(cells, quoting)] * 2,
                    [""],
                ]
            )
        rows += export_file(
            f"orders_{file_index}.csv", *lines, first_line_no=rng.choice([0, 1, 100])
        )
    rng.shuffle(rows)
    return rows


def _make_order_lines(rng: random.Random) -> list[dict]:
    shared_columns = (
        "days_for_shipping_real",
        "delivery_status",
        "late_delivery_risk",
        "sales",
    )
    choices = {
        "order_item_id": range(30, 200),
        "order_id": [*range(1, 40), None],
        "customer_id": [1, 1, 1, 1, 2, 3, 4, None],
        "order_date": [*[at(days=-day) for day in range(5)], None],
        "market": ["East", "West", "unknown", "", None, None, None],
        "customer_segment": ["Home", "Trade", None, None],
        **{name: EVENT_VALUES[name] for name in shared_columns},
    }
    return [
        {name: rng.choice(options) for name, options in choices.items()}
        for _ in range(300)
    ]
