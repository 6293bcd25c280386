"""Strict line-by-line parsing of sales CSV files, so a malformed line cannot affect other records.

Spark's CSV reader repairs stray quotes, rounds decimals and accepts multiple number and date
formats. POS data that needs such coercion should be quarantined instead, so lines are validated
with regexes. All quantifiers are possessive, so matching stays linear-time on malformed input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    get,
    greatest,
    isnull,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructField

from tillwise.sources.schemas import SALES_CSV_LINES, TILL_SALES
from tillwise.sources.workspace import materialise_to_parquet

STATUS_LOADED = "loaded"
REQUIRED_FIELDS = ("transaction_id", "sale_date", "store_id", "product_id", "quantity")

_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD_PATTERN = (
    rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{len(TILL_SALES) - 1}}}\z"
)


def _get_type_pattern(data_type: DataType) -> str:
    """Return the format regex for a data type. Range validation is left to the cast."""
    if isinstance(data_type, DateType):
        return r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
    if isinstance(data_type, DecimalType):
        return rf"\A-?[0-9]++(?:\.[0-9]{{1,{data_type.scale}}}+0*+)?\z"
    return r"\A-?[0-9]++\z"


def _unquote(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def _split_record(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), quoted_fields
    )


def _cast_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return nullif(text, lit(""))
    return when(
        text.rlike(_get_type_pattern(field.dataType)), text.try_cast(field.dataType)
    )


def parse_sales_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into 13 typed columns and a validation ``status``.

    The status is 'malformed', 'bad_value', 'missing_value' or, for a valid line, 'loaded'.
    Headers and empty lines are skipped.
    """
    records = lines.withColumn(
        "record", regexp_replace("line_text", r"\r\z", "")
    ).filter((col("line_no") != 1) & ~col("line_text").isin("", "\r"))
    split_df = records.select(
        *SALES_CSV_LINES.names, _split_record(col("record")).alias("fields")
    )
    unquoted_df = split_df.withColumns(
        {
            f"{name}_text": _unquote(get("fields", i))
            for i, name in enumerate(TILL_SALES.names)
        }
    )
    typed_df = unquoted_df.withColumns(
        {f.name: _cast_field(col(f"{f.name}_text"), f) for f in TILL_SALES}
    )
    cast_failures = [
        (col(f"{name}_text") != "") & isnull(name) for name in TILL_SALES.names
    ]
    status = (
        when(~array_size("fields").eqNullSafe(len(TILL_SALES)), "malformed")
        .when(greatest(*cast_failures), "bad_value")
        .when(greatest(*map(isnull, REQUIRED_FIELDS)), "missing_value")
        .otherwise(STATUS_LOADED)
    )
    return typed_df.select(
        *SALES_CSV_LINES.names, status.alias("status"), *TILL_SALES.names
    )


def mark_duplicates(parsed_df: DataFrame) -> DataFrame:
    """Mark all but the first valid line of each transaction as 'duplicate'."""
    is_valid = col("status") == STATUS_LOADED
    valid_df = parsed_df.filter(is_valid)
    # Join back only the duplicated ids. Materialising them lets Spark broadcast a small result,
    # or otherwise plan a new shuffle in which it can split skewed partitions.
    duplicate_ids = materialise_to_parquet(
        valid_df.groupBy("transaction_id")
        .agg(F.min("line_id").alias("first_line"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    status = when(col("line_id") > col("first_line"), "duplicate").otherwise(
        STATUS_LOADED
    )
    marked_df = valid_df.join(duplicate_ids, "transaction_id", "left").withColumn(
        "status", status
    )
    return marked_df.select(parsed_df.columns).unionByName(parsed_df.filter(~is_valid))
