"""SQL fragments for DuckDB statements that restate the jobs' results over the same tables.

The statements live beside each job as constants and serve as independent
checks: they are written directly in SQL, row by row, without the eager
aggregation or replay tricks the Spark jobs use.
"""

from __future__ import annotations

# Valid ISO-8601 event time text and its zone suffix (RE2 syntax).
ISO_TIME_RE = r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?"
ZONE_RE = r"(Z|[+-]\d{2}:\d{2})$"


def event_time_sql(col: str) -> str:
    """Event time text to a naive UTC TIMESTAMP, NULL when invalid."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '{ISO_TIME_RE}') THEN "
        f"(CASE WHEN regexp_matches({col}, '{ZONE_RE}') THEN try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC' "
        f"ELSE try_cast({col} AS TIMESTAMP) END) END)"
    )


def amount_sql(col: str) -> str:
    """Dollar text to DECIMAL(18,2) as the jobs read prices."""
    bare = f"replace(regexp_replace({col}, '^\\$', ''), ',', '')"
    return f"(CASE WHEN regexp_full_match({bare}, '[0-9]+(\\.[0-9]{{1,2}})?') THEN try_cast({bare} AS DECIMAL(18,2)) END)"


VALID_CATALOG_MESSAGES_SQL = """
SELECT "offset", ("timestamp" AT TIME ZONE 'UTC') AS msg_time,
       json_extract_string(j, '$.item_id') AS item_id,
       json_extract_string(j, '$.ListPrice') AS list_price,
       json_extract_string(j, '$.Genre') AS genre
FROM (SELECT "offset", "timestamp", try(decode(value)) AS j FROM catalog_messages) m
WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT' AND json_type(j, '$.item_id') = 'VARCHAR'
"""

LATEST_PRICES_SQL = f"""
SELECT item_id, list_price, genre, {amount_sql('list_price')} AS amount
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY "offset" DESC) AS rn
      FROM ({VALID_CATALOG_MESSAGES_SQL}) v) x
WHERE rn = 1
"""

SALES_PAIRS_SQL = f"""
SELECT a.item_id, a.cart_id, c.user_id, c.payment_method, p.amount, p.genre,
       {event_time_sql('c."timestamp"')} AS t, {event_time_sql('a."timestamp"')} AS cart_t
FROM cart_adds a
JOIN checkouts c ON a.cart_id = c.cart_id
JOIN ({LATEST_PRICES_SQL}) p ON p.item_id = a.item_id
"""
