"""The two views of the till sales feed that all downstream datasets are built from.

*Sales lines* are used for financial reporting: every transaction with a known store, product and
customer, refunds included. *Purchases* are used to train demand and customer models: every
transaction with a positive quantity, whether or not its ids are known.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillwise.functions.arithmetic import line_cost, line_revenue
from tillwise.functions.calendar import calendar_attributes, calendar_features
from tillwise.session import GROUPED_ROWS_PER_TASK, repartition_by_keys
from tillwise.sources.schemas import AMOUNT, TILL_SALES

SALE_ID_COLUMNS = ("store_id", "product_id", "customer_id")

# Number of customer hash buckets used to detect skew (too many sales for one task).
CUSTOMER_BUCKETS = 4096
SALES_PER_SHARE = GROUPED_ROWS_PER_TASK // 2


def deduplicate_sales(sales: DataFrame, *ids: str) -> DataFrame:
    """Deduplicate sales by transaction. ``ids`` are the string id columns used downstream.

    Duplicates are identical in every column, so adding ``ids`` to the key gives the same result.
    With the strings in the key and only fixed-width values outside it, Spark can use a hash
    aggregate that merges duplicates before the shuffle, and it still prunes unused columns.
    """
    return sales.dropDuplicates(["transaction_id", *ids])


class SalesByCustomer:
    """Deduplicated sales, partitioned so that a customer join need not reshuffle them.

    Duplicates have the same customer, so one shuffle serves both deduplication and the join.
    Sales with a null customer id are partitioned by transaction id. Skewed customers are salted
    by transaction id, and the customer's row is replicated for each salt value.
    See ``deduplicate_sales`` for ``ids``.
    """

    def __init__(self, sales: DataFrame, *ids: str):
        customer_hash = pmod(xxhash64("customer_id"), lit(CUSTOMER_BUCKETS))
        bucket = when(isnotnull("customer_id"), customer_hash)
        bucket_sizes = dict(sales.groupBy(bucket).count().collect())
        total_rows = sum(bucket_sizes.values())
        skew_threshold = max(SALES_PER_SHARE, 4 * total_rows // CUSTOMER_BUCKETS)
        skewed_buckets = [
            key
            for key, size in bucket_sizes.items()
            if key is not None and size > skew_threshold
        ]
        self._keys = {"_buyer": coalesce("customer_id", "transaction_id")}
        self._listed = {"_listed_buyer": col("customer_id")}
        if skewed_buckets:
            num_salts = math.ceil(
                max(map(bucket_sizes.get, skewed_buckets)) / SALES_PER_SHARE
            )
            salts_per_key = (
                when(bucket.isin(skewed_buckets), num_salts).otherwise(1).cast("bigint")
            )
            self._keys["_share"] = pmod(xxhash64("transaction_id"), salts_per_key)
            self._listed["_listed_share"] = explode(sequence(lit(0), salts_per_key - 1))
        partitioned = repartition_by_keys(
            sales, *self._keys.values(), rows=total_rows
        ).withColumns(self._keys)
        self._placed = deduplicate_sales(partitioned, *ids, *self._keys)

    @property
    def rows(self) -> DataFrame:
        """The deduplicated sales, without the internal partition key columns."""
        return self._placed.drop(*self._keys)

    def join(self, customers: DataFrame, how: str = "inner") -> DataFrame:
        """Join the sales to ``customers`` on customer id. Null ids never match."""
        keyed_customers = customers.withColumns(self._listed).drop("customer_id")
        conditions = [
            col(left) == col(right) for left, right in zip(self._keys, self._listed)
        ]
        joined = self._placed.join(
            keyed_customers, [*conditions, isnotnull("customer_id")], how
        )
        return joined.drop(*self._keys, *self._listed)


def is_purchase() -> Column:
    """Return a predicate for rows with a positive quantity, excluding refunds and voids."""
    return col("quantity") > 0


def purchases(sales: DataFrame, *ids: str) -> DataFrame:
    """Return deduplicated sales with a positive quantity. See ``deduplicate_sales`` for ``ids``."""
    return deduplicate_sales(sales.filter(is_purchase()), *ids)


def last_purchase_day(sales: DataFrame, days_before: int = 0) -> Column:
    """Return the latest purchase date minus ``days_before`` as a scalar subquery for filters."""
    return (
        sales.filter(is_purchase())
        .agg(date_sub(F.max("sale_date"), days_before))
        .scalar()
    )


def promotion_flag() -> Column:
    """Convert the numeric promotion flag to a boolean: true for 1, null for null, else false."""
    return col("promotion") == 1


def enrich_matched_sales(
    sales: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Inner join sales to customer, store and product master data, and add calendar attributes."""
    enriched = (
        sales.join(
            customers.select("customer_id", "customer_name", "customer_type"),
            "customer_id",
        )
        .join(stores.select("store_id", "store_name", "region"), "store_id")
        .join(products.select("product_id", "product_name", "category"), "product_id")
    )
    derived_columns = {
        "promotion": promotion_flag(),
        **calendar_attributes(col("full_date")),
    }
    return enriched.withColumnRenamed("sale_date", "full_date").withColumns(
        derived_columns
    )


def build_sales_lines(
    sales: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Build the rows of the warehouse's sales detail view directly from the raw tables."""
    return enrich_matched_sales(
        deduplicate_sales(sales, *SALE_ID_COLUMNS), products, stores, customers
    )


def join_master(
    rows: DataFrame, master: DataFrame, join_key: str, row_id: str, how: str
) -> DataFrame:
    """Outer or anti join to ``master``, partitioning null join keys by ``row_id`` to avoid skew."""
    condition = (coalesce(join_key, row_id) == col("listed_id")) & isnotnull(join_key)
    return rows.join(
        master.withColumnRenamed(join_key, "listed_id"), condition, how
    ).drop("listed_id")


def append_new_sales(sales: DataFrame, batch: DataFrame) -> DataFrame:
    """Append the rows of ``batch`` whose transactions are not already in ``sales``."""
    return sales.unionByName(find_new_transactions(batch, sales))


def find_new_transactions(batch: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the rows of ``batch`` whose ``transaction_id`` is not in ``existing``.

    This join order lets Spark broadcast a small batch and avoid shuffling the existing ids.
    """
    batch_ids = batch.select("transaction_id").distinct()
    duplicate_ids = existing.select("transaction_id").join(
        batch_ids, "transaction_id", "left_semi"
    )
    return batch.join(duplicate_ids.distinct(), "transaction_id", "left_anti").select(
        batch.columns
    )


def enrich_purchases(
    sales: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return every purchase with master data and calendar attributes; unmatched ids give nulls."""
    customer_types = customers.select("customer_id", "customer_type")
    return (
        SalesByCustomer(sales.filter(is_purchase()), *SALE_ID_COLUMNS)
        .join(customer_types, "left")
        .join(stores.select("store_id", "store_name", "region"), "store_id", "left")
        .join(
            products.select("product_id", "product_name", "category"),
            "product_id",
            "left",
        )
        .withColumns(calendar_features(col("sale_date")))
        .select(
            *TILL_SALES.names,
            *["product_name", "category", "store_name", "region", "customer_type"],
            *["year", "month", "day_of_week", "is_weekend"],
        )
    )


def compute_line_amounts(sales: DataFrame) -> DataFrame:
    """Compute revenue, cost and profit from price, cost, quantity and discount, rounding last."""
    amounts = {
        "revenue": line_revenue(),
        "cost": line_cost(),
        "profit": line_revenue() - line_cost(),
    }
    return sales.withColumns(
        {name: F.round(x, 2).cast(AMOUNT) for name, x in amounts.items()}
    )
