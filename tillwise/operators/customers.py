"""Customer recency, frequency and monetary value (RFM) metrics and segment reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc

from tillwise.functions.arithmetic import zero_if_null, percent, ratio
from tillwise.operators.ordering import add_row_number
from tillwise.operators.sales import SalesByCustomer, is_purchase, last_purchase_day
from tillwise.operators.slices import totals_by_slice

RFM = ("recency", "frequency", "monetary")

HIGH_VALUE = "High Value"
LOYAL = "Loyal"
AT_RISK = "At Risk"
SEGMENTS = (HIGH_VALUE, LOYAL, AT_RISK)


def customer_totals(purchased: DataFrame) -> DataFrame:
    """Return the last purchase date, transaction count and total spend per customer ID."""
    return purchased.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase"),
        count("*").alias("frequency"),
        zero_if_null(F.sum("revenue")).alias("monetary"),
    )


def with_recency(totals_df: DataFrame, as_of_date: Column) -> DataFrame:
    """Drop null customer IDs and add recency in days, where a purchase on ``as_of_date`` is 1."""
    identified_df = totals_df.filter(col("customer_id").isNotNull())
    return identified_df.withColumn(
        "recency", datediff(as_of_date, "last_purchase") + 1
    )


def customer_rfm(sales_df: DataFrame) -> DataFrame:
    """Compute RFM as of the latest purchase overall, including buyers not in the customer table."""
    purchases_df = SalesByCustomer(sales_df.filter(is_purchase()), "customer_id").rows
    return with_recency(customer_totals(purchases_df), last_purchase_day(sales_df))


def _rfm_totals() -> dict[str, Column]:
    return {"customers": count("*")} | {name: F.sum(name) for name in RFM}


def _rfm_means() -> list[Column]:
    return [ratio(col(name), col("customers")).alias(f"avg_{name}") for name in RFM]


def profile_customers(customers_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the customer count and mean RFM values per group."""
    agg_exprs = [total.alias(name) for name, total in _rfm_totals().items()]
    return (
        customers_df.groupBy(*group_cols)
        .agg(*agg_exprs)
        .select(*group_cols, "customers", *_rfm_means())
    )


def segment_kpis(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's RFM profile and customer share for every customer type slice."""
    dimensions = ["customer_type", "segment"]
    slices_df = totals_by_slice(segmented_df, dimensions, [], _rfm_totals())
    # The maximum count within a customer type is its 'All' subtotal.
    type_total = F.max("customers").over(Window.partitionBy("customer_type"))
    share = percent(col("customers"), type_total).alias("share_pct")
    return slices_df.select(*dimensions, "customers", share, *_rfm_means())


def retention_worklist(segmented_df: DataFrame) -> DataFrame:
    """Rank at-risk customers by total spend, then days since last purchase, both descending."""
    at_risk_df = segmented_df.filter(col("segment") == AT_RISK)
    worklist_df = at_risk_df.select(
        "customer_id", "customer_name", "customer_type", *RFM
    )
    return add_row_number(
        worklist_df, [desc("monetary"), desc("recency"), "customer_id"]
    )
