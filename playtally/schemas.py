"""Explicit schemas for every layer. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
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

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 6)
MONEY_TOTAL = DecimalType(28, 6)
DATE = DateType()
UTC_TIME = TimestampNTZType()


def schema(*base_fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by nullable ``columns``."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


RAW_EVENTS = schema(
    event_id=TEXT,
    user_id=TEXT,
    session_id=TEXT,
    event_name=TEXT,
    event_ts=LONG,
    platform=TEXT,
    country=TEXT,
    app_version=TEXT,
    device_model=TEXT,
    level=INT,
    result=TEXT,
    duration_sec=INT,
    revenue_usd=MONEY,
    currency=TEXT,
    updated_at=LONG,
)
EVENT_FIELDS = tuple(RAW_EVENTS.names)

STAGED_EVENTS = schema(
    event_id=TEXT,
    user_id=TEXT,
    session_id=TEXT,
    event_name=TEXT,
    event_ts=UTC_TIME,
    platform=TEXT,
    country=TEXT,
    app_version=TEXT,
    device_model=TEXT,
    level=INT,
    result=TEXT,
    duration_sec=INT,
    revenue_usd=MONEY,
    currency=TEXT,
    event_date=DATE,
    updated_at=UTC_TIME,
)

TEXT_EVENTS = schema(**dict.fromkeys(EVENT_FIELDS, TEXT))
MESSAGES = schema(msg_offset=LONG, msg_key=TEXT, payload=TEXT, received_at=UTC_TIME)
EVENT_FEED = schema(*schema(feed_offset=LONG, batch_no=INT), *RAW_EVENTS)
BACKFILL_EVENTS = schema(*schema(line_no=LONG), *TEXT_EVENTS)
STAGED_CHANGES = schema(*schema(change_type=TEXT), *STAGED_EVENTS)
LOAD_STATE = schema(asset_key=TEXT, last_updated_at=LONG)
DELIVERY_STATE = schema(asset_key=TEXT, last_batch_no=LONG)

DAILY_KPIS = schema(
    event_date=DATE,
    dau=LONG,
    sessions=LONG,
    new_users=LONG,
    payers=LONG,
    iap_revenue_usd=DOUBLE,
    ad_revenue_usd=DOUBLE,
    total_revenue_usd=DOUBLE,
    arpdau=DOUBLE,
    arppu=DOUBLE,
    sessions_per_user=DOUBLE,
    avg_session_duration_sec=DOUBLE,
)

LEVEL_FUNNEL_DAILY = schema(
    event_date=DATE,
    level=INT,
    level_start_users=LONG,
    level_complete_users=LONG,
    win_users=LONG,
    fail_users=LONG,
    completion_rate=DOUBLE,
    win_rate=DOUBLE,
)

CHURN_DAILY = schema(
    event_date=DATE,
    installs=LONG,
    d1_active=LONG,
    d1_churn_pct=DOUBLE,
    d7_active=LONG,
    d7_churn_pct=DOUBLE,
    d30_active=LONG,
    d30_churn_pct=DOUBLE,
)

DAILY_AUDIENCES = schema(
    event_date=DATE, country=TEXT, sessions=LONG, audience=BinaryType()
)
PLAYER_DATES = schema(
    user_id=TEXT, registration_dates=ArrayType(DATE), active_dates=ArrayType(DATE)
)
