"""Build small shop datasets for tests. All names, contact details and corrupted text are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillworks.sources import schemas

Rows = Sequence[Mapping[str, object]]

TABLES = {
    table.name: table
    for table in vars(schemas).values()
    if isinstance(table, schemas.Table)
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# C0 is a hot key with a third of the rows. The last two IDs sort differently by code point and in UTF-16.
_CUSTOMERS = (
    ["C0"] * 16
    + [f"C{n}" for n in range(1, 24)]
    + [None, "", " C1", "c2", "7", "7.0", "\uff21", "\U0001f600"]
)
_PRODUCTS = [f"P{n}" for n in range(14)] + [None, "", "p1 "]
_AMOUNTS = [
    100.0,
    100.0,
    100.0,
    0.1,
    0.2,
    19.99,
    4999.99,
    5000.0,
    7250.5,
    -300.25,
    0.0,
    None,
    nan,
]
_RATINGS = [1.0, 3.5, 5.0, None, None, nan]
_PAYMENT_MODES = [
    "UPI",
    " upi ",
    "COD",
    "Debit Card",
    "Debit Card",
    "Credit Card",
    "debit card",
    "Unknown",
    "",
    None,
]
_STATES = ["North", "South", "north", "", None]
_TEXTS = [
    "fine",
    'said "wow", twice\nthen left',
    "C:\\path\\",
    "बहुत बढ़िया",
    " padded ",
    "NaN?",
    "",
    None,
]
_INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "31-01-2024",
    "2024-3-5",
    "2024-03-05 ",
    "2024-03-05T00:00:00",
]
# Just before New York's daylight saving transition, when clocks skip from 02:00 to 03:00.
_LOG_START = datetime(2024, 3, 10, 1, 30)


def write_file(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to Parquet with the table's schema. Omitted columns are null; `file_row` defaults to 1, 2, ..."""
    table = TABLES[table_name]
    columns = {**table.columns, **({schemas.FILE_ROW: "bigint"} if table.key else {})}
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns.items()]
    )
    numbered_rows = [
        {schemas.FILE_ROW: row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(numbered_rows, schema), path)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write a source folder with one file per table."""
    for table_name, rows in tables.items():
        write_file(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def append_files(folder: Path, **tables: Rows) -> str:
    """Append a part file to each given table, simulating new data arriving in a streaming source."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        write_file(
            table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet",
            table_name,
            rows,
        )
    return str(folder)


def make_log_record(
    partition: int, offset: int, payload: str | None = None, **fields: object
) -> dict:
    """Build a log record. If `payload` is None, use `fields` serialized as JSON."""
    return {
        "log_partition": partition,
        "log_offset": offset,
        "msg_key": fields.get("customer_id") or "",
        "payload": json.dumps(fields) if payload is None else payload,
    }


def generate_dirty_tables(seed: int = 11) -> dict[str, Rows]:
    """Generate all tables from small value pools so duplicates, ties, nulls and invalid values are common."""
    rng = random.Random(seed)
    return {
        "shop_customers": _with_duplicates(
            rng, [_random_customer(rng) for _ in range(60)]
        ),
        "shop_products": _with_duplicates(
            rng, [_random_product(rng) for _ in range(30)]
        ),
        "shop_orders": _with_duplicates(rng, [_random_order(rng) for _ in range(300)]),
        "sale_log": _random_log_records(rng),
        "group_offsets": [
            {
                "consumer_group": group,
                "log_partition": partition,
                "committed_offset": rng.randrange(450),
            }
            for group in ("revenue", "audit", "backfill", "Audit")
            for partition in rng.sample([0, 1, 2, 5, 9], 4)
        ],
        "charge_requests": _with_duplicates(
            rng, [_random_charge(rng, index) for index in range(300)]
        ),
        "revenue_exports": _random_exports(rng),
        "order_csv_lines": _order_lines(),
        "lookup_requests": [
            {
                "request_id": index,
                "customer_ids": rng.choices(_CUSTOMERS, k=index % 5) if index else None,
            }
            for index in range(20)
        ],
        "listing_requests": [
            {
                "request_id": index,
                "customer_id": customer,
                "row_limit": rng.choice([None, 0, -1, 1, 3, 200, 2**40]),
            }
            for index, customer in enumerate([*_CUSTOMERS, "nobody", None, None, ""])
        ],
    }


def _with_duplicates(rng: random.Random, rows: Rows) -> Rows:
    numbered_rows = [
        {**row, schemas.FILE_ROW: row_number} for row_number, row in enumerate(rows, 1)
    ]
    all_rows = numbered_rows + rng.choices(numbered_rows, k=len(rows) // 8)
    return rng.sample(all_rows, len(all_rows))


def _random_date(rng: random.Random) -> str | None:
    if rng.random() < 0.1:
        return rng.choice(_INVALID_DATES)
    return f"{rng.choice(['2024-01', '2024-02', '2024-04', '2025-08', '2025-12'])}-{rng.randrange(1, 30):02}"


def _random_customer(rng: random.Random) -> dict:
    return {
        "customer_id": rng.choice([*_CUSTOMERS, "idle"]),
        "customer_name": rng.choice(_TEXTS),
        "date_of_birth": _random_date(rng),
        "registration_date": _random_date(rng),
        "email": rng.choice(
            [
                None,
                " ",
                f"m{rng.randrange(9)}@x.invalid",
                f" M{rng.randrange(9)}@X.invalid",
            ]
        ),
        "phone": rng.choice(
            [None, "000-000", f"+00 {rng.randrange(9)}1", f"(00){rng.randrange(9)}-1"]
        ),
        "city": rng.choice(_TEXTS),
        "state": rng.choice(_STATES),
        "customer_tier": rng.choice(["Gold", " gold", "", None]),
        "total_orders": rng.choice([0, 7, None]),
        "total_spent": rng.choice(_AMOUNTS),
    }


def _random_product(rng: random.Random) -> dict:
    return {
        "product_id": rng.choice([*_PRODUCTS[1:], "unsold"]),
        "product_name": rng.choice(_TEXTS),
        "category": rng.choice(["Books", "books ", "Toys", "", None]),
        "brand": rng.choice(_TEXTS),
        "avg_rating": rng.choice(_RATINGS),
    }


def _random_order(rng: random.Random) -> dict:
    return {
        "order_id": f"O{rng.randrange(400)}",
        "customer_id": rng.choice(_CUSTOMERS),
        "product_id": rng.choice(_PRODUCTS),
        "order_date": _random_date(rng),
        "delivery_date": _random_date(rng),
        "quantity": rng.choice([1, 2, None]),
        "total_amount": rng.choice(_AMOUNTS),
        "payment_mode": rng.choice(_PAYMENT_MODES),
        "order_status": rng.choice(["Delivered", "Returned", None]),
        "rating": rng.choice(_RATINGS),
        "review_text": rng.choice(_TEXTS),
        "state": rng.choice(_STATES),
    }


def _random_timestamp(rng: random.Random, day_offset: int) -> datetime:
    """Return a timestamp on a quarter hour or one second after it, to exercise window boundaries."""
    return _LOG_START + timedelta(
        days=day_offset, minutes=15 * rng.randrange(7), seconds=rng.choice([0, 0, 0, 1])
    )


def _random_log_records(rng: random.Random) -> Rows:
    """Generate log records with conflicting duplicate event IDs across partitions and events arriving days late."""
    records = []
    for offset in range(400):
        day_offset = [0, 1, 2, 3, 25][
            offset // 80 if rng.random() < 0.8 else rng.randrange(offset // 80 + 1)
        ]
        invalid_time = rng.choice(
            [None, "", "2024-03-10", "2024-03-10 01:30:00", "2024-03-10T24:00:00"]
        )
        fields = {
            **_random_order(rng),
            "event_id": rng.choice([None, "", "hot", *[f"E{rng.randrange(450)}"] * 12]),
            "event_time": (
                _random_timestamp(rng, day_offset).isoformat()
                if rng.random() < 0.9
                else invalid_time
            ),
            "payment_method": rng.choice(_PAYMENT_MODES),
            "mechanism": rng.choice(_PAYMENT_MODES),
        }
        text = json.dumps(
            {name: value for name, value in fields.items() if rng.random() < 0.97}
        )
        corrupted = rng.choice(
            [
                text[:-1],
                text[:60],
                text + "}",
                text + "," + text,
                f"[{text}]",
                "",
                "null",
            ]
        )
        payload = corrupted if rng.random() < 0.06 else text
        records.append(
            make_log_record(
                rng.choice([0, 1, 1, 2, 5]),
                offset,
                payload,
                customer_id=fields["customer_id"],
            )
        )
    return records


def _random_charge(rng: random.Random, request_id: int) -> dict:
    jitter = timedelta(microseconds=rng.choice([0, 0, 1, -1, 400_000_000]))
    return {
        "request_id": request_id,
        "received_at": _random_timestamp(rng, rng.randrange(3)) + jitter,
        "amount_cents": rng.choice([10_000, 10_000, 10_000, 1_999, 0, None]),
        "customer_id": rng.choice(_CUSTOMERS),
        "idempotency_key": rng.choice(
            [None, "", "ключ", " k1", f"k{rng.randrange(60)}"]
        ),
    }


def _random_exports(rng: random.Random) -> Rows:
    metrics = {
        "txn_count": 2,
        "revenue_total": 30.5,
        "revenue_mean": 15.25,
        "quantity_total": 3,
        "rating_mean": None,
    }
    overrides = [
        {"txn_count": 4},
        {"revenue_total": 30.51},
        {"revenue_mean": nan},
        {"quantity_total": None},
    ]
    overrides += [
        {"rating_mean": 4.0},
        {"rating_mean": nan},
        {"revenue_total": 30.5 + 1e-9},
        {},
        {},
    ]
    systems = ["baseline", "batch", "stream", "service"]
    rows = [
        ("clean", system, customer, {}) for system in systems for customer in ("C1", "")
    ]
    rows += [
        ("dirty", rng.choice(systems), rng.choice(_CUSTOMERS), rng.choice(overrides))
        for _ in range(200)
    ]
    rows += [
        ("one-sided", "service", "C1", {}),
        ("ids", "baseline", "7", {}),
        ("ids", "stream", "7.0", {}),
    ]
    return [
        {
            "export_month": month,
            "export_system": system,
            "customer_id": customer,
            **metrics,
            **override,
        }
        for month, system, customer, override in rows
    ]


ORDER_FILES = {
    "a.csv": [
        "\ufeffOrder_ID,Customer_ID,Order_Date,Amount,Total_Amount,Payment Method,Quantity",
        'O1,C1,2024-01-05,9,"₹1,234.50",UPI,2',
        "",
        'N1,,2024-01-06,9,-12,"",x',
        "N2,C2,2024-01-07,9,,COD,1",
        "N3,C2,2024-02-30,9,5,COD,1",
        ",C2,2024-01-07,9,5,COD,1",
        "N4,C2,2024-01-07,9,5",
        "N5,C2,2024-01-07,9,5,COD,1,surplus",
        'N6,C2,2024-01-07,9,5,COD,"1',
        'N7,"say ""hi"", C3",2024-01-07,9, 7.5 ,"Debit, Card",1e3',
        "N8,C2,2024-01-07,9,NaN,COD,1",
    ],
    "b.csv": [
        "sales,ORDER_ID, payment_mode,sales",
        "10,O1,UPI,1",
        "11,O1,UPI,1",
        "12,N1,UPI,1",
        "1.,N9,UPI,1",
    ],
    "header_only.csv": ['"order_id",customer_id,order_date,amount,paymentmode'],
}


def _order_lines() -> Rows:
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in ORDER_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ]
