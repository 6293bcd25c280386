"""Schemas for the input tables and for job outputs read by downstream jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Stock, demand and forecasts share the store-product grain.
STORE_PRODUCT_KEY = ["store_id", "product_id"]

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(14, 2)
TOTAL = DecimalType(24, 2)
FRACTION = DecimalType(6, 4)
UNITS = DecimalType(20, 3)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS = build_schema(
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    unit_cost=PRICE,
    unit_price=PRICE,
    reorder_level=INT,
)

STORES = build_schema(store_id=STRING, store_name=STRING, region=STRING)

CUSTOMERS = build_schema(
    customer_id=STRING, customer_name=STRING, customer_type=STRING, join_date=DATE
)

# Raw point-of-sale (POS) records. Head office adds posted_at when it posts each row.
TILL_SALES = build_schema(
    transaction_id=STRING,
    sale_date=DATE,
    store_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    quantity=INT,
    unit_price=PRICE,
    unit_cost=PRICE,
    discount_pct=FRACTION,
    revenue=AMOUNT,
    cost=AMOUNT,
    profit=AMOUNT,
    promotion=INT,
)

SALES = StructType([*TILL_SALES, StructField("posted_at", TIMESTAMP)])

SALES_CSV_LINES = build_schema(
    line_id=LONG, file_name=STRING, line_no=INT, line_text=STRING
)

INVENTORY = build_schema(
    store_id=STRING,
    product_id=STRING,
    snapshot_date=DATE,
    stock_on_hand=INT,
    reorder_level=INT,
)

STOCK_COUNTS = StructType(
    [StructField("count_id", LONG), *INVENTORY, StructField("posted_at", TIMESTAMP)]
)

FORECAST = build_schema(
    as_of_date=DATE,
    forecast_date=DATE,
    horizon_day=INT,
    store_id=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    forecast_quantity=DOUBLE,
    model=STRING,
)

CUSTOMER_SEGMENTS = build_schema(
    customer_id=STRING,
    last_purchase=DATE,
    frequency=LONG,
    monetary=TOTAL,
    recency=INT,
    cluster=INT,
    segment=STRING,
)

REORDER_RECOMMENDATIONS = StructType(
    [
        *INVENTORY,
        *build_schema(
            units_last_30_days=LONG,
            avg_daily_demand_30d=DOUBLE,
            estimated_days_cover=DOUBLE,
            forecast_14d_demand=DOUBLE,
            safety_stock=DOUBLE,
            demand_based_target=DOUBLE,
            policy_target_stock=DOUBLE,
            target_stock=DOUBLE,
            recommended_reorder_qty=LONG,
            inventory_action=STRING,
            recommendation_reason=STRING,
        ),
    ]
)

INVENTORY_RISK = build_schema(
    store_id=STRING,
    product_id=STRING,
    horizon_days=INT,
    snapshot_date=DATE,
    stock_on_hand=INT,
    reorder_level=INT,
    expected_demand=UNITS,
    projected_net_stock=UNITS,
    expected_coverage_gap_units=LONG,
    stock_signal=STRING,
)

HOLDOUT_PREDICTIONS = build_schema(
    sale_date=DATE,
    store_id=STRING,
    product_id=STRING,
    product_name=STRING,
    category=STRING,
    quantity=LONG,
    predicted_quantity=DOUBLE,
    absolute_error=DOUBLE,
)

TRAINING_REPORT = build_schema(
    model=STRING,
    training_start=DATE,
    training_end=DATE,
    testing_start=DATE,
    testing_end=DATE,
    training_rows=LONG,
    testing_rows=LONG,
    errors=ArrayType(build_schema(model=STRING, mae=DOUBLE, rmse=DOUBLE)),
    best_baseline=STRING,
    mae_improvement_pct=DOUBLE,
    best_model=STRING,
    verdict=STRING,
)
