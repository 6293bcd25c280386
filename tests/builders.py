"""Builders for small test datasets. All names, ids and amounts are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.calendar import DateRange
from tillwise.operators.demand import SERIES_LABELS, DemandSeries
from tillwise.sources.schemas import TILL_SALES
from tillwise.sources.tables import SCHEMAS
from tillwise.sources.workspace import create_small_dataframe

LAST_DAY = date(2026, 3, 31)
CENT = Decimal("0.01")


def frame(spark: SparkSession, schema: str | StructType, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return create_small_dataframe(spark, rows, schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = df.select(*(columns or df.columns)).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def append_parquet_file(folder: Path | str, table: str, rows) -> None:
    """Atomically add a Parquet part file to a table."""
    schema = SCHEMAS[table]
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    arrow_table = pa.Table.from_pylist(rows, schema=to_arrow_schema(schema))
    pq.write_table(arrow_table, path / ".arriving")
    (path / ".arriving").rename(path / f"part-{len(list(path.iterdir())):05d}.parquet")


def write_tables(folder: Path, **tables) -> str:
    """Write each table's rows as Parquet under ``folder`` and return the directory path."""
    for table, rows in tables.items():
        append_parquet_file(folder, table, rows)
    return str(folder)


def days_ago(days: int) -> date:
    return LAST_DAY - timedelta(days)


def make_sale(
    transaction_id: str, sale_date: date = LAST_DAY, quantity: int = 1, **values
) -> dict:
    """Build a sale, defaulting to product P1, store S1, customer C1 and a unit price of 10.00."""
    return {
        "transaction_id": transaction_id,
        "sale_date": sale_date,
        "store_id": "S1",
        "customer_id": "C1",
        "product_id": "P1",
        "quantity": quantity,
        "unit_price": Decimal(10),
        "unit_cost": Decimal(6),
        "discount_pct": Decimal(0),
        "revenue": Decimal(10 * quantity),
        "cost": Decimal(6 * quantity),
        "profit": Decimal(4 * quantity),
        "promotion": 0,
        "posted_at": datetime.combine(sale_date, time(18)),
    } | values


def make_forecast_rows(
    store_id: str, product_id: str, quantity: float, model: str = "Buyer Plan"
) -> list[dict]:
    """Build a valid 14-day forecast with a constant daily quantity."""
    return [
        {
            "as_of_date": LAST_DAY,
            "forecast_date": days_ago(-day),
            "horizon_day": day,
            "store_id": store_id,
            "product_id": product_id,
            "forecast_quantity": quantity,
            "model": model,
        }
        for day in range(1, 15)
    ]


def make_master_tables() -> dict[str, list]:
    """Build master data with two stores, two products and two customers."""
    return {
        "stores": [("S1", "Harbour", "North"), ("S2", "Hill", "South")],
        "products": [
            ("P1", "Tea", "Drinks", None, None, 5),
            ("P2", "Bun", "Bakery", None, None, 5),
        ],
        "retail_customers": [
            ("C1", "Ada", "Retail", None),
            ("C2", "Bo", "Loyalty", None),
        ],
    }


def make_demand_series(
    spark: SparkSession, quantities: dict[tuple[str, str], list[int]]
) -> DemandSeries:
    """Build series ending on ``LAST_DAY``. A product's category is the first letter of its id."""
    rows = [
        (
            store,
            product,
            product,
            product[0],
            [0, *accumulate(map(int, daily_quantities))],
        )
        for (store, product), daily_quantities in quantities.items()
    ]
    schema = f"{' string, '.join(SERIES_LABELS)} string, sold_before array<bigint>"
    date_range = DateRange.ending(LAST_DAY, len(rows[0][-1]) - 1)
    return DemandSeries(frame(spark, schema, rows), date_range, len(rows))


def make_edge_case_tables(seed: int = 7, n_days: int = 230) -> dict[str, list]:
    """Build all input tables, covering the edge cases that the feed's data contract allows.

    Includes nulls, duplicates, unknown ids, ids that differ in case or whitespace, literal 'All'
    values, duplicate names, tied and zero revenues, and a month without sales. The data is skewed
    towards one customer, one store-product pair and one transaction.
    """
    rng = random.Random(seed)
    stores = [
        ("S1", "Harbour", "North"),
        ("S1 ", "Harbour", "South"),
        ("s1", "Harbour", "North"),
        ("All", 'The "Hill", Unit 2', "All"),
        ("", None, None),
        ("S9", "Never Opened", "East"),
    ]
    product_names = [
        "Tea",
        "Tea",
        "tea ",
        "All",
        "Ünï \U0001f35e",
        "Ünï \uff21",
        "",
        "Free",
        "Blank",
        "Rare",
    ]
    product_names += ["Line\r\nbreak", "Back\\slash", "Unsold"]
    categories = [
        "Drinks",
        "Drinks",
        "All",
        "Bakery",
        "Z",
        "Z",
        "a",
        "Gifts",
        "Void",
        "Season",
    ]
    categories += ["B", "C", "D"]
    products = [
        (f"P{n}", *row, None, None, None)
        for n, row in enumerate(zip(product_names, categories))
    ]
    customer_types = ["Retail", "Retail", "retail", "Loyalty ", "All", None]
    customer_names = ["", " padded ", None, 'a,"b"\nc', "\\N", "NULL"]
    customers = [
        (f"C{n}", rng.choice(customer_names), rng.choice(customer_types), None)
        for n in range(40)
    ]
    pairs = [(s, p) for s, *_ in [*stores, ("S?",)] for p, *_ in [*products, ("P?",)]]
    sales = _make_edge_case_sales(rng, n_days)
    return {
        "stores": stores,
        "products": products,
        "retail_customers": [*customers, ("", "No id", "Alone", LAST_DAY)],
        "pos_sales": sales,
        "sales_csv_lines": _as_csv_lines(rng, sales[:300]),
        "inventory": _with_duplicates(
            rng, [_make_inventory_row(rng, p) for p in pairs if rng.random() < 0.9]
        ),
        "stock_counts": _with_duplicates(
            rng, [_make_stock_count_row(rng, n, rng.choice(pairs)) for n in range(250)]
        ),
        "demand_plans": [
            row for pair in pairs for row in _make_edge_case_forecasts(rng, pair)
        ],
        "delivery_stores": [
            ("S?", "Now listed", None),
            ("", "Named", None),
            *stores[1:4],
        ],
        "delivery_products": [
            ("p0", "Tea", "New"),
            ("P1", "tea", "Drinks"),
            *products[2:],
        ],
        "delivery_customers": [
            ("C41", None),
            ("C1", None, "Retail", LAST_DAY),
            *customers[3:],
        ],
        "delivery_sales": _make_incremental_sales(rng, sales),
    }


def _make_incremental_sales(rng: random.Random, sales: list[dict]) -> list[dict]:
    """Build ten days of new sales plus redelivered transactions, some with changed values."""
    existing_rows = list({row["transaction_id"]: row for row in sales}.values())[:400]
    new_rows = [
        row | {"transaction_id": f"N{index}", "sale_date": days_ago(-1 - index % 10)}
        for index, row in enumerate(existing_rows)
    ]
    changed_rows = [
        row | {"quantity": 9, "sale_date": days_ago(-2)} for row in existing_rows[:40]
    ]
    return _with_duplicates(rng, new_rows + changed_rows + existing_rows[40:120])


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _make_edge_case_sales(rng: random.Random, n_days: int) -> list[dict]:
    sales = []
    for index in range(3000):
        day = days_ago(rng.randrange(n_days))
        product = rng.choice([0, 0, 0, 0, *range(12), "?"])
        if day.month == 12 or (product == 9 and day.month not in (9, 2)):
            continue
        quantity = rng.choice([1, 1, 1, 2, 2, 3, 4, 5, 7, 0, -1])
        price = Decimal(0 if product == 7 else rng.choice(["0.99", "2.50", "10.00"]))
        discount = Decimal(rng.choice(["0", "0", "0.1", "0.3333", "1.25", "-0.05"]))
        revenue = (price * quantity * (1 - discount)).quantize(CENT) + rng.choice(
            [0] * 9 + [CENT]
        )
        customer_ids = [
            f"C{rng.randrange(max(5, 44 * (LAST_DAY - day).days // n_days))}"
            for _ in range(5)
        ]
        row = make_sale(
            f"T{index}",
            day,
            quantity,
            store_id=rng.choice(["S1", "S1", "S1", "S1 ", "s1", "All", "", "S?"]),
            product_id=f"P{product}",
            customer_id=rng.choice(["C1", "C1", "C1", None, "", *customer_ids]),
            unit_price=price,
            discount_pct=discount,
            revenue=None if product == 8 else revenue,
            profit=revenue - 6 * quantity,
            promotion=rng.choice([0, 0, 1, 2]),
            posted_at=datetime.combine(day, time.max)
            + timedelta(rng.choice([0] * 9 + [5, 70])),
        )
        nullable_columns = [
            "unit_price",
            "unit_cost",
            "discount_pct",
            "revenue",
            "cost",
            "profit",
            "promotion",
        ]
        sales.append(
            row | {name: None for name in nullable_columns if rng.random() < 0.04}
        )
    sales += [
        make_sale("first purchase", days_ago(n_days), store_id="S?"),
        make_sale("last purchase", LAST_DAY, customer_id=None),
        make_sale("refund after the last purchase", days_ago(-3), -2),
    ]
    return _with_duplicates(rng, sales + [make_sale("resent", days_ago(3), 2)] * 1000)


def _make_inventory_row(rng: random.Random, pair: tuple[str, str]) -> tuple:
    stock = rng.choice([0, 0, 1, 2, 4, 5, 8, 10, 12, 25, 60, 2**31 - 1, -1, None])
    reorder_level = rng.choice([0, 4, 4, 4, 8, 8, 8, 10, 10, 20, -1, None])
    return *pair, days_ago(rng.choice([0] * 12 + [2])), stock, reorder_level


def _make_stock_count_row(
    rng: random.Random, count_id: int, pair: tuple[str, str]
) -> tuple:
    *_, stock, reorder_level = _make_inventory_row(rng, pair)
    return (
        count_id,
        *pair,
        days_ago(rng.randrange(-1, 3)),
        stock,
        reorder_level,
        datetime(2026, 4, 2),
    )


def _make_edge_case_forecasts(rng: random.Random, pair: tuple[str, str]) -> list[dict]:
    invalid_overrides = [
        {"forecast_quantity": x} for x in (None, -0.001, float("nan"), float("inf"))
    ]
    invalid_overrides += [{"as_of_date": days_ago(7)}, {"forecast_date": LAST_DAY}]
    invalid_overrides += [
        {"horizon_day": day, "forecast_date": days_ago(-day)} for day in (0, 3, 15)
    ]
    rows = []
    for model in rng.choice(
        [["Buyer Plan"]] * 4 + [["Buyer Plan", "Supplier Plan"]] * 4 + [["x"]]
    ):
        quantity = rng.choice(
            [0.0, 0.0, -0.0, 0.0005, 0.1, 0.2855, 0.5, 1.0, 1.0005, 2.675]
        )
        forecast_rows = make_forecast_rows(*pair, quantity, model)
        if rng.random() < 0.35:
            rng.choice(forecast_rows).update(rng.choice(invalid_overrides))
        rows += forecast_rows
    return rows


def _as_csv_lines(rng: random.Random, sales: list[dict]) -> list[tuple]:
    lines = [",".join(TILL_SALES.names)]
    for row in sales:
        fields = [
            "" if row[name] is None else str(row[name]) for name in TILL_SALES.names
        ]
        if rng.random() < 0.3:
            fields = [f'"{field}"' for field in fields]
        if rng.random() < 0.4:
            edge_case_values = [
                "",
                '""',
                " 1",
                "1e3",
                "1.005",
                "1.500",
                "2026-02-30",
                '"',
                'a"b',
                "x,y",
                '"x,y"',
            ]
            fields[rng.randrange(len(fields))] = rng.choice(edge_case_values)
        lines.append(",".join(fields) + rng.choice(["", "", "\r"]))
    return [(n, "till.csv", n, line) for n, line in enumerate([*lines, "", "\r"], 1)]
