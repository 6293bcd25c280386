"""DuckDB reference queries for the loading jobs' results."""

from tillwise.plans.loading import STAGING_TABLES
from tillwise.sources.schemas import STRING, TILL_SALES
from tillwise.sources.tables import SCHEMAS


def _profile_sql(name: str, source: str) -> str:
    null_count = " + ".join(
        f"count(*) - count({column})" for column in SCHEMAS[source].names
    )
    string_cols = [field.name for field in SCHEMAS[source] if field.dataType == STRING]
    char_count = " + ".join(
        f"coalesce(sum(length({column})), 0)" for column in string_cols
    )
    return f"""SELECT '{name}' AS table_name, count(*) AS row_count, {null_count} AS null_cells,
        ({char_count})::BIGINT AS text_chars FROM {source}"""


STAGING_LOAD = " UNION ALL ".join(
    _profile_sql(name, source) for name, source in STAGING_TABLES.items()
)

_FIELD_PATTERN = """"(?:[^"]|"")*"|[^",]*"""
_INTEGER_PATTERN = "-?[0-9]+"
_MONEY_PATTERN = r"-?[0-9]+(\.[0-9]{1,2}0*)?"


def _cast_field_sql(index: int, pattern: str, sql_type: str) -> str:
    return f"if(regexp_full_match(f[{index}], '{pattern}'), try_cast(f[{index}] AS {sql_type}), NULL)"


SALES_CSV_INGEST = rf"""WITH records AS (
    SELECT line_id, file_name, regexp_replace(line_text, '\r\z', '') AS record
    FROM sales_csv_lines WHERE line_no <> 1 AND record <> ''
),
split AS (
    SELECT *, regexp_full_match(record, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{12}}') AS well_formed,
           [nullif(if(x LIKE '"%', replace(x[2:-2], '""', '"'), x), '')
            FOR x IN regexp_extract_all(record || ',', '({_FIELD_PATTERN}),', 1)] AS f
    FROM records
),
typed AS (
    SELECT *, f[1] AS transaction_id,
           if(f[2] >= '0001', {_cast_field_sql(2, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "DATE")}, NULL) AS sale_date,
           f[3] AS store_id, f[4] AS customer_id, f[5] AS product_id,
           {_cast_field_sql(6, _INTEGER_PATTERN, "INT")} AS quantity,
           {_cast_field_sql(7, _MONEY_PATTERN, "DECIMAL(12, 2)")} AS unit_price,
           {_cast_field_sql(8, _MONEY_PATTERN, "DECIMAL(12, 2)")} AS unit_cost,
           {_cast_field_sql(9, r"-?[0-9]+(\.[0-9]{1,4}0*)?", "DECIMAL(6, 4)")} AS discount_pct,
           {_cast_field_sql(10, _MONEY_PATTERN, "DECIMAL(14, 2)")} AS revenue,
           {_cast_field_sql(11, _MONEY_PATTERN, "DECIMAL(14, 2)")} AS cost,
           {_cast_field_sql(12, _MONEY_PATTERN, "DECIMAL(14, 2)")} AS profit,
           {_cast_field_sql(13, _INTEGER_PATTERN, "INT")} AS promotion
    FROM split
),
judged AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'malformed'
        WHEN list_count(f) > {" + ".join(f"({name} IS NOT NULL)::INT" for name in TILL_SALES.names)}
            THEN 'bad_value'
        WHEN list_count([f[1], f[2], f[3], f[5], f[6]]) < 5 THEN 'missing_value' END AS fault
    FROM typed
),
final AS (
    SELECT *, coalesce(fault, if(row_number() OVER w = 1, 'loaded', 'duplicate')) AS status
    FROM judged WINDOW w AS (PARTITION BY fault, transaction_id ORDER BY line_id)
)
SELECT line_id, file_name, status,
       {", ".join(f"if(status = 'loaded', {name}, NULL) AS {name}" for name in TILL_SALES.names)}
FROM final
"""
