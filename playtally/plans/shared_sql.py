"""DuckDB SQL fragments shared by several query definitions."""

from playtally import schemas
from playtally.functions.times import MAX_EPOCH_MS

EVENT_FIELDS = ", ".join(schemas.EVENT_FIELDS)
STAGED_COLUMNS = ", ".join(schemas.STAGED_EVENTS.names)

LATEST_EVENT_DATE = "(SELECT max(event_date) FROM staged_events)"
IS_REVENUE_EVENT = "event_name IN ('iap_purchase', 'ad_impression')"
INSTALLS = """(
    SELECT user_id, min(event_date) AS install_date
    FROM staged_events WHERE event_name = 'user_register' GROUP BY user_id)"""
ACTIVITY = """(
    SELECT DISTINCT user_id, event_date AS active_date
    FROM staged_events WHERE event_name = 'session_start' AND event_date IS NOT NULL)"""
LAST_ACTIVE_DATES = f"(SELECT user_id, max(active_date) AS last_active_date FROM {ACTIVITY} GROUP BY user_id)"
REGISTRATIONS = """(
    SELECT user_id, platform, country FROM staged_events WHERE event_name = 'user_register'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_ts NULLS LAST, event_id) = 1)"""


def percent(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for the exact percentage of two counts, rounded half up."""
    scale = 10**decimals
    return f"(((({numerator}) * {1000 * scale}) // nullif({denominator}, 0) + 5) // 10)::DOUBLE / {scale}"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio that evaluates to 0 when the denominator is 0."""
    return f"CASE WHEN {denominator} = 0 THEN 0 ELSE ({numerator})::DOUBLE / ({denominator}) END"


def headline_metric(metric: str, value_expr: str, with_delta: bool = True) -> str:
    """Build a query for the latest non-null ``value_expr`` in the daily table ``mart`` and its percent change."""
    delta_expr = (
        "100 * (v[1] - v[2]) / nullif(abs(v[2]), 0)" if with_delta else "NULL::DOUBLE"
    )
    return f"""
    SELECT '{metric}' AS metric, coalesce(v[1], 0) AS value, {delta_expr} AS delta_pct FROM (
        SELECT list(({value_expr})::DOUBLE ORDER BY event_date DESC) AS v
        FROM mart WHERE event_date IS NOT NULL AND {value_expr} IS NOT NULL)"""


def mark(loader: str) -> str:
    """Build SQL for a loader's stored watermark, defaulting to 0."""
    return f"coalesce((SELECT last_updated_at FROM load_state WHERE asset_key = '{loader}'), 0)"


def loader_watermark(loader: str) -> str:
    """Build SQL for a loader's exclusive lower bound: its watermark minus a five-minute lookback."""
    return f"greatest(0, {mark(loader)} - 300000)"


def with_staged_events(events_sql: str, query: str) -> str:
    """Wrap ``query`` so that it reads the result of ``events_sql`` instead of the staging table."""
    return f"WITH changed AS ({events_sql}) SELECT * FROM (WITH staged_events AS (FROM changed) SELECT * FROM ({query}))"


def select_latest_versions(source_sql: str, tie_breaker: str) -> str:
    """Build a query for the latest version of each event in ``source_sql``."""
    return f"""
    SELECT * FROM ({source_sql}) WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC NULLS LAST, {tie_breaker} DESC) = 1"""


def upsert_events(table: str, source_sql: str, columns: str) -> str:
    """Build a query for ``table`` after upserting ``source_sql``, which must have one row per event and wins ties."""
    union_sql = f"SELECT {columns}, 0 AS side FROM {table} UNION ALL SELECT {columns}, 1 FROM ({source_sql})"
    return f"SELECT {columns} FROM ({select_latest_versions(union_sql, 'side')})"


def from_epoch_ms(column: str) -> str:
    """Build SQL that converts epoch milliseconds to a timestamp, or null if out of range."""
    return f"make_timestamp(CASE WHEN {column} BETWEEN -{MAX_EPOCH_MS} AND {MAX_EPOCH_MS} THEN {column} * 1000 END)"


def _trim_whitespace(column: str) -> str:
    whitespace = r"[\pZ\t-\r\x1c-\x1f\x{85}]+"
    return f"regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')"


CLEAN_TEXT = f"""
    lower({_trim_whitespace("event_name")}) AS event_name, lower({_trim_whitespace("platform")}) AS platform,
    lower({_trim_whitespace("result")}) AS result, upper({_trim_whitespace("country")}) AS country,
    upper({_trim_whitespace("currency")}) AS currency, {_trim_whitespace("app_version")} AS app_version,
    {_trim_whitespace("device_model")} AS device_model"""
CLEAN_REVENUE = "CASE WHEN coalesce(revenue_usd, 0) >= 0 THEN coalesce(revenue_usd, 0) END AS revenue_usd"
EPOCH_TIMES = f"{from_epoch_ms('event_ts')} AS event_ts, {from_epoch_ms('updated_at')} AS updated_at"


def clean_events(
    source_sql: str, timestamp_exprs: str = EPOCH_TIMES, kept: str = STAGED_COLUMNS
) -> str:
    """Build a query that normalizes ``source_sql`` for staging and drops rows missing required fields."""
    return f"""
    SELECT {kept} FROM (
        SELECT *, event_ts::DATE AS event_date
        FROM (SELECT * REPLACE ({timestamp_exprs}, {CLEAN_TEXT}, {CLEAN_REVENUE}) FROM ({source_sql})))
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND updated_at IS NOT NULL"""


def parse_integer(column: str, sql_type: str) -> str:
    """Build SQL that parses a string as an integer, or null unless it is digits with an optional sign."""
    return f"try_cast(CASE WHEN regexp_full_match({column}, ' *[+-]?[0-9]+ *') THEN {column} END AS {sql_type})"


def parse_amount(column: str) -> str:
    """Build SQL that parses a string as a monetary amount, or null unless it is a finite decimal."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"try_cast(CASE WHEN regexp_full_match({column}, '{pattern}') THEN {column} END AS DECIMAL(18, 6))"


JSON_OBJECTS = """(
    SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS doc
    FROM (SELECT DISTINCT * FROM topic_messages))"""
_TEXT_FIELDS = ", ".join(f"doc ->> '{name}' AS {name}" for name in schemas.EVENT_FIELDS)
PARSED_MESSAGES = f"""(
    SELECT *, event_id IS NOT NULL
        AND (texts.event_ts IS NULL OR event_ts IS NOT NULL)
        AND (texts.updated_at IS NULL OR updated_at IS NOT NULL)
        AND (coalesce(texts.level, '') = '' OR level IS NOT NULL)
        AND (coalesce(texts.duration_sec, '') = '' OR duration_sec IS NOT NULL)
        AND (coalesce(texts.revenue_usd, '') = '' OR revenue_usd IS NOT NULL) AS accepted
    FROM (
        SELECT * REPLACE (
            {parse_integer("event_ts", "BIGINT")} AS event_ts, {parse_integer("updated_at", "BIGINT")} AS updated_at,
            {parse_integer("level", "INTEGER")} AS level, {parse_integer("duration_sec", "INTEGER")} AS duration_sec,
            {parse_amount("revenue_usd")} AS revenue_usd),
            struct_pack(event_ts, updated_at, level, duration_sec, revenue_usd) AS texts
        FROM (SELECT *, {_TEXT_FIELDS} FROM {JSON_OBJECTS})))"""
ACCEPTED_EVENTS = (
    f"SELECT msg_offset, {EVENT_FIELDS} FROM {PARSED_MESSAGES} WHERE accepted"
)
