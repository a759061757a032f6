"""SQL fragments shared by the `..._SQL` reference queries defined alongside the plans.

Each reference query expresses its plan's expected result in simple DuckDB SQL and is not designed to scale. The
library never runs them; the tests compare every plan against its query. Timestamps are naive UTC, and `us` is a
timestamp in microseconds since the epoch.
"""

from tickloom.plans.inputs import CUTOVER

CUTOVER_US = int(CUTOVER.timestamp()) * 1_000_000


def floor_us(micros: str, seconds: int | str) -> str:
    interval_us = f"({seconds} * 1000000::BIGINT)"
    return f"({micros} - ({micros} % {interval_us} + {interval_us}) % {interval_us})"


def cents(price: str) -> str:
    return f"({price}::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT"


def cent_mean(
    window_size: int | str, order_by: str = "us, seq", partition_by: str = "symbol"
) -> str:
    """Build SQL for the moving average of the last `window_size` prices, rounded to cents, half away from zero."""
    window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS {window_size} - 1 PRECEDING)"
    total = f"sum({cents('price')}) {window}"
    count = f"count(*) {window}"
    return f"(sign({total}) * ((2 * abs({total}) + {count}) // (2 * {count})))::DOUBLE / 100"


def windows_sql(table: str, seconds: int | str, group_by: str = "symbol") -> str:
    return f"""(
        SELECT *, make_timestamp(start_us) AS window_start, start_us + seconds * 1000000::BIGINT AS end_us,
               make_timestamp(end_us) AS window_end,
               (end_price - start_price) / nullif(start_price, 0) AS price_change_pct
        FROM (SELECT {group_by}, {floor_us("us", seconds)} AS start_us, min({seconds}) AS seconds,
                     count(*) AS tick_count, avg(price) AS mean_price,
                     first(price ORDER BY us, seq) AS start_price, last(price ORDER BY us, seq) AS end_price,
                     last(seq ORDER BY us, seq) AS last_seq
              FROM {table} GROUP BY {group_by}, start_us))"""


def json_objects_sql(table: str, col: str = "payload") -> str:
    """Build a subquery that adds `doc`: the value of `col` if it is a JSON object, otherwise null."""
    return f"""(
        SELECT *, CASE WHEN json_valid({col}) THEN CASE WHEN json_type({col}) = 'OBJECT' THEN {col} END END AS doc
        FROM {table})"""


def text_field(name: str) -> str:
    return f"json_extract_string(doc, '$.{name}')"


def string_field(name: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN {text_field(name)} END"
    )


def number_field(name: str) -> str:
    value = f"try_cast({text_field(name)} AS DOUBLE)"
    is_number = f"json_type(doc, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} AND isfinite({value}) THEN {value} END"


def integer_field(name: str, sql_type: str = "BIGINT") -> str:
    is_integer = f"json_type(doc, '$.{name}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({text_field(name)} AS {sql_type}) END"


def time_field_us(name: str) -> str:
    text = text_field(name)
    naive_pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""CASE
        WHEN regexp_full_match({text}, '{naive_pattern}') THEN epoch_us(try_cast({text} AS TIMESTAMP))
        WHEN regexp_full_match({text}, '{naive_pattern}(Z|[+-]\d\d:\d\d)') THEN epoch_us(try_cast({text} AS TIMESTAMPTZ))
        END"""


USABLE_CTE = """usable AS (
    SELECT seq, symbol, price, volume, epoch_us(event_ts) AS us, make_timestamp(epoch_us(event_ts)) AS event_ts,
           epoch_us(arrived_at) AS arrived_us
    FROM ticks WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND isfinite(price))"""

WINDOWS_CTE = f"{USABLE_CTE}, windows AS {windows_sql('usable', 30)}"

SIGNALS_CTE = f"{WINDOWS_CTE}, signals AS (SELECT * FROM windows WHERE abs(price_change_pct) > 0.02)"

SIGNAL_COLUMNS = (
    "symbol, window_start, window_end, start_price, end_price, price_change_pct"
)

STEPS_CTE = """steps AS (
    SELECT seq, symbol, step_return, epoch_us(event_ts) AS us, make_timestamp(epoch_us(event_ts)) AS event_ts
    FROM tick_returns WHERE symbol IS NOT NULL AND event_ts IS NOT NULL AND isfinite(step_return))"""

DECODED_CTE = f"""decoded AS (
    SELECT seq, run_id, doc, epoch_us(arrived_at) AS arrived_us, {text_field("symbol")} AS symbol,
           {number_field("price")} AS price, {text_field("timestamp")} AS ts_text,
           {time_field_us("timestamp")} AS us
    FROM {json_objects_sql("market_data")}),
    valid AS (SELECT * FROM decoded WHERE symbol IS NOT NULL AND price IS NOT NULL AND us IS NOT NULL)"""

_BOTH_TOPICS_SQL = """(SELECT 'market_data' AS topic, * FROM market_data
                   UNION ALL SELECT 'momentum_events', * FROM momentum_events)"""

MESSAGES_CTE = f"""messages AS (
    SELECT *, epoch_us(arrived_at) AS arrived_us, {text_field("symbol")} AS symbol,
           {text_field("timestamp")} AS stamp, {text_field("sma")} AS sma
    FROM {json_objects_sql(_BOTH_TOPICS_SQL)})"""
