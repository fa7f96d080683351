"""Datasets and generators for the test stores. All people, orders and texts are synthetic."""

import csv
import io
import math
import random
from datetime import datetime, timedelta

from orderlens import schema
from orderlens.functions.outcomes import KNOWN_STATUSES
from orderlens.plans.failures import WATCHED_PRODUCTS
from orderlens.sources.csv_records import NULL_TOKENS

MALFORMED_NUMBERS = ("12,50", "3x", " 7", "1e3", "1.234", "5\n")


def rows(text: str) -> list[tuple]:
    """Parse rows in the format ``a,b; c,-``, where ``-`` represents null."""
    return [
        tuple(None if value == "-" else value for value in row.strip().split(","))
        for row in text.split(";")
    ]


def payments(text: str) -> list[dict]:
    return [
        {"order_id": order_id, "payment_value": value} for order_id, value in rows(text)
    ]


def items(text: str) -> list[dict]:
    return [
        {"order_id": order_id, "product_id": product_id}
        for order_id, product_id in rows(text)
    ]


# Small enough to compute every KPI by hand.
SMALL_STORE = {
    schema.CUSTOMERS: [
        {
            "customer_id": customer_id,
            "customer_unique_id": unique_id,
            "customer_state": state,
        }
        for customer_id, unique_id, state in rows(
            "c1,u1,SP; c2,u1,SP; c3,u1,RJ; c4,u2,SP; c5,u3,MG; c6,u4,-; c7,-,RJ"
        )
    ],
    schema.ORDERS: rows(
        "o1,c1,delivered; o2,c2,delivered; o3,c3,delivered; o4,c4,delivered; o5,c5,delivered;"
        "o6,c6,delivered; o7,c7,delivered; o8,c9,delivered; o9,c1,canceled; o10,c4,unavailable;"
        "o11,c4,shipped; o12,c4,-; o13,c4,unavailable"
    ),
    schema.PAYMENTS: payments(
        "o1,60; o1,40; o2,50; o3,120; o4,30; o6,500; o7,10; o8,70; o9,999"
    ),
    schema.ITEMS: items(
        "o1,p1; o9,p1; o9,p1; o10,p1; o2,p2; o3,p2; o10,p3; o11,p4; o12,p4; o4,p5; o9,p5; o5,p6;"
        "o9,p7; o10,p7"
    ),
    schema.PRODUCTS: rows("p1,saude; p2,carros; p3,bebes; p4,som; p5,sem_nome; p6,-"),
    schema.TRANSLATION: rows("saude,health; carros,auto; bebes,baby; som,audio"),
}

# Minimal complete export, with one CSV string per table.
CSV_EXPORT = {
    schema.CUSTOMERS: "customer_id,customer_unique_id,customer_state\nc1,u1,SP\nc2,u2,RJ\n",
    schema.ORDERS: (
        "order_id,customer_id,order_status,order_purchase_timestamp\n"
        "o1,c1,delivered,2024-01-02 03:04:05\no2,c2,delivered,\no3,c2,canceled,\n"
    ),
    schema.REVIEWS: "review_id,order_id,review_score\nr1,o1,5\n",
    schema.TRANSLATION: "product_category_name,product_category_name_english\nk1,pots\nk2,pans\n",
    schema.GEOLOCATION: "geolocation_zip_code_prefix,geolocation_lat\n01,1.5\n",
    schema.PAYMENTS: "order_id,payment_value\no1,10.50\no2,4\n",
    schema.SELLERS: "seller_id\ns1\n",
    schema.ITEMS: "order_id,product_id\no1,p1\no2,p2\no3,p2\n",
    schema.PRODUCTS: "product_id,product_category_name\np1,k1\np2,k2\n",
}


def to_numbered_files(export: dict[str, str]) -> dict[str, str]:
    return {f"{table}-1.csv": text for table, text in export.items()}


def generate_messy_store(seed: int, n_orders: int = 150) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicates, ties, spelling variants and boundary timestamps."""
    rng = random.Random(seed)
    tables = _generate_messy_tables(rng, n_orders)
    export = _generate_messy_tables(rng, n_orders)
    files = {
        "dataset/archive/orders_dataset-1.csv": "order_id\nold\n",
        "dataset/orders_dataset-1.csv.tmp": "order_id\nhalf\n",
        "dataset/orders_dataset-x.csv": '\n\r\n"order, ""id""",, NA\r\nstray\n',
        "dataset/orders_dataset.csv": "order_id\nunnumbered\n",
        "dataset/orders_dataset-7.CSV": "order_id\nupper\n",
        "dataset/orders_dataset-8.csv": "",
        "dataset/orders_dataset-9.csv": "order_status,order_id",
        "dataset/sellers_dataset-9.csv": (
            "seller_id,is.open,rating,unused\n007,TRUE,1e3,\n8,false,+.5,"
        ),
        "dataset/_notes [1].csv": "\N{BYTE ORDER MARK}a\n",
    }
    for table in schema.EXTRACT_TABLES:
        for part in range(2):
            files[f"dataset/{table}-00{part}.csv"] = generate_messy_csv(
                rng, table, export[table][part::2]
            )
    for part in range(4):
        text = generate_messy_csv(
            rng, schema.PAYMENTS, export[schema.PAYMENTS][part::4]
        )
        files[f"incoming/{schema.PAYMENTS}-{part}.csv"] = text
    files[f"incoming/{schema.PAYMENTS}-4.csv"] = text
    files[f"incoming/old/{schema.PAYMENTS}-5.csv"] = text
    tables[schema.FILE_ARCHIVE] = [
        (path, "2025-01-01", text) for path, text in files.items()
    ]
    return tables


def generate_skewed_store(seed: int) -> dict[str, list[dict]]:
    """Generate messy tables where each ID column has a hot key in about a third of the rows."""
    rng = random.Random(seed)
    id_columns = (
        "order_id",
        "customer_id",
        "customer_unique_id",
        "product_id",
        "seller_id",
    )
    tables = _generate_messy_tables(rng, 60)
    del tables[schema.UPDATES]
    return {
        table: [
            {
                name: "hot" if name in id_columns and rng.random() < 1 / 3 else value
                for name, value in zip(schema.COLUMNS[table], row)
            }
            for row in table_rows
        ]
        for table, table_rows in tables.items()
    }


def generate_messy_csv(rng: random.Random, table: str, records: list[tuple]) -> str:
    """Return CSV text with random column order, quoting and line endings, and some corrupt rows."""
    column_names = list(schema.COLUMNS[table])
    column_order = rng.sample(range(len(column_names)), len(column_names))
    buffer = io.StringIO()
    buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}"]))
    for row_index, record in enumerate([column_names, *records]):
        fields = [
            rng.choice(NULL_TOKENS) if record[i] is None else record[i]
            for i in column_order
        ]
        fault_selector = rng.random() if row_index else 1
        if fault_selector < 0.03:
            fields.append(rng.choice(["", "extra"]))
        elif fault_selector < 0.06:
            fields.pop()
        elif fault_selector < 0.09:
            fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_NUMBERS)
        elif fault_selector < 0.12:
            buffer.write(rng.choice(["\n", "\r\n"]))
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerow(fields)
    return buffer.getvalue().rstrip("\r\n") + rng.choice(["", "\n"])


def _generate_messy_tables(rng: random.Random, size: int) -> dict[str, list[tuple]]:
    def make_sampler(*values):
        return lambda: rng.choice(values)

    def make_id_sampler(prefix: str, count: int, *extra_ids: str):
        return make_sampler(
            *extra_ids, "", *(f"{prefix}{number}" for number in range(count))
        )

    def sample_ts() -> datetime:
        day = rng.choice([(2023, 12, 31), (2024, 3, 10), (2024, 9, 30), (2024, 11, 3)])
        return datetime(*day) + timedelta(
            days=rng.choice([0, 0, 0, 1, 14, 27, 28, 30]),
            minutes=30 * rng.randrange(7),
            microseconds=rng.choice([0, 0, 0, 1]),
        )

    def generate_rows(count: int, *samplers) -> list[tuple]:
        records = [
            tuple(None if rng.random() < 0.06 else sampler() for sampler in samplers)
            for _ in range(count)
        ]
        return records + rng.choices(records, k=count // 8)

    order_id = make_id_sampler("o", size)
    customer_id = make_id_sampler("c", size // 3)
    seller_id = make_id_sampler("s", 6)
    product_id = make_id_sampler("p", size // 4, *WATCHED_PRODUCTS * 3)
    status = make_sampler(
        *KNOWN_STATUSES, *["delivered"] * 7, "shipped", "Delivered", "delivered ", ""
    )
    state = make_sampler("AA", "AA", "AA", "BB", "aa", " AA", "", "Ａ", "\U0001f600")
    city = make_sampler("São Lua", "sao lua", " SÃO LUA ", "Öst", "ost\t", " ", "")
    category = make_sampler("k1", "k1", "k2", "k3", "k4", "k5", "K1", "none")
    amount = make_sampler(
        "0", "0.01", "0.10", "10", "10.01", "10.02", "25.50", "-10", "99999.99"
    )
    zip_prefix = make_sampler(1, 2, 3, 4, 5)
    small_int = make_sampler(0, 1, 2, 3)
    measurement = make_sampler(0.0, 1.5, 20.0, 300.0, math.nan, -1.0)
    coordinate = make_sampler(
        0.0, -0.0, 1.5, 3.25, -12.5, 40.0, 90.0, 91.0, -180.0, math.nan
    )
    review_text = make_sampler(
        "",
        "Good",
        'so "bad",\r\nlate',
        "GOOD\n\n\\",
        " weiß 😀 ",
        "WEISS 😀",
        '"',
        '","',
    )
    updates = generate_rows(3 * size, order_id, customer_id, status, sample_ts)
    updates = [(number, *update, sample_ts()) for number, update in enumerate(updates)]
    return {
        schema.ORDERS: generate_rows(
            size,
            order_id,
            customer_id,
            status,
            sample_ts,
            sample_ts,
            sample_ts,
            sample_ts,
            sample_ts,
        ),
        schema.CUSTOMERS: generate_rows(
            size // 2,
            customer_id,
            make_id_sampler("u", size // 6),
            zip_prefix,
            city,
            state,
        ),
        schema.PAYMENTS: generate_rows(
            size, order_id, small_int, make_sampler("card", "slip"), small_int, amount
        ),
        schema.ITEMS: generate_rows(
            3 * size,
            order_id,
            small_int,
            product_id,
            seller_id,
            sample_ts,
            amount,
            amount,
        ),
        schema.PRODUCTS: generate_rows(
            size // 3, product_id, category, small_int, *[measurement] * 4
        ),
        schema.TRANSLATION: rows(
            "k1,pots; k2,pans; k3,pans; k4,Rugs; k5,étuis; k6,unused"
        ),
        schema.SELLERS: generate_rows(8, seller_id, zip_prefix, city, state),
        schema.REVIEWS: generate_rows(
            size,
            order_id,
            order_id,
            make_sampler(*range(7)),
            review_text,
            review_text,
            sample_ts,
            sample_ts,
        ),
        schema.GEOLOCATION: generate_rows(
            size // 2, make_sampler(1, 2, 3, 4, 6), coordinate, coordinate, city, state
        ),
        schema.UPDATES: updates + rng.choices(updates, k=size // 4),
    }
