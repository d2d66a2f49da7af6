"""Schema definitions for the warehouse, its raw inputs and the affiliate tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(table: StructType, **columns: DataType) -> StructType:
    """Return a new schema with ``columns`` appended."""
    return StructType([*table, *schema(**columns)])


def columns_of_type(table: StructType, data_type: DataType) -> list[str]:
    return [field.name for field in table if field.dataType == data_type]


USERS = schema(
    user_id=BIGINT,
    email=TEXT,
    phone=TEXT,
    aff=BIGINT,
    aff_model=TEXT,
    afftrack=TEXT,
    platform=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    registered=TIMESTAMP_NTZ,
    country=TEXT,
    currency=TEXT,
    balance=DOUBLE,
    training_currency=TEXT,
    training_balance=DOUBLE,
    age=TEXT,
    gender=TEXT,
    city=TEXT,
    pnl=DOUBLE,
    deposits=DOUBLE,
    withdrawals=DOUBLE,
    deposits_count=BIGINT,
    brand=TEXT,
    android_advertising_id=TEXT,
    idfa=TEXT,
)

DEPOSITS = schema(
    transaction_id=BIGINT,
    transaction_amount=DOUBLE,
    user_id=BIGINT,
    country_name=TEXT,
    transaction_type=TEXT,
    transaction_created=TIMESTAMP_NTZ,
    transaction_updated=TIMESTAMP_NTZ,
    paygate=TEXT,
    payment_method=TEXT,
    paysystem=TEXT,
    transaction_platform_name=TEXT,
    transaction_platform_group=TEXT,
    aff_id=BIGINT,
    aff_model=TEXT,
    traffic_group=TEXT,
    registration_date=TIMESTAMP_NTZ,
    registration_platform_name=TEXT,
    registration_platform_group=TEXT,
)

TRADES = schema(
    position_id=BIGINT,
    user_id=BIGINT,
    position_created=TIMESTAMP_NTZ,
    position_closed=TIMESTAMP_NTZ,
    instrument_type=TEXT,
    asset=TEXT,
    instrument_direction=TEXT,
    total_investment=DOUBLE,
    investment_real=DOUBLE,
    investment_bonus=DOUBLE,
    total_volume=DOUBLE,
    volume_real=DOUBLE,
    volume_bonus=DOUBLE,
    gross_pnl=DOUBLE,
    net_pnl_real=DOUBLE,
    pnl_bonus=DOUBLE,
    total_result=DOUBLE,
    result_real=DOUBLE,
    result_bonus=DOUBLE,
    leverage=DOUBLE,
    state=TEXT,
    close_reason=TEXT,
    trading_platform_name=TEXT,
    trading_platform_group=TEXT,
    commission=DOUBLE,
    overnight=DOUBLE,
    custodial=DOUBLE,
    margin_call=DOUBLE,
    dividends=DOUBLE,
)


@dataclass(frozen=True)
class Entity:
    """Metadata for a warehouse table: its schema and its key, event time, control amount and export columns."""

    schema: StructType
    key: str
    time: str
    control_amount: str
    export_columns: tuple[str, ...]

    @property
    def staged_schema(self) -> StructType:
        """Schema of a staged daily extract, with all export columns still as strings."""
        return schema(
            row_id=BIGINT, batch_no=INT, **dict.fromkeys(self.export_columns, TEXT)
        )


# Listed in load order: trades are validated against previously loaded customers.
ENTITIES = {
    "users": Entity(
        USERS, "user_id", "registered", "balance", ("id", *USERS.names[1:])
    ),
    "deposits": Entity(
        DEPOSITS,
        "transaction_id",
        "transaction_created",
        "transaction_amount",
        ("unique_id", *DEPOSITS.names),
    ),
    "trades": Entity(
        TRADES,
        "position_id",
        "position_created",
        "gross_pnl",
        ("unique_id", *TRADES.names),
    ),
}

# Sort key for staged versions of a row; higher values are newer.
ARRIVAL_ORDER = ("batch_no", "row_id")

EXPORT_FILES = schema(
    export_id=BIGINT,
    report=TEXT,
    chunk_start=DATE,
    chunk_end=DATE,
    attempt=INT,
    fetched_at=TIMESTAMP_NTZ,
    header_text=TEXT,
)
EXPORT_LINES = schema(line_id=BIGINT, export_id=BIGINT, line_text=TEXT)
AFFILIATE_PAGES = schema(page_id=BIGINT, fetched_at=TIMESTAMP_NTZ, body=TEXT)
ROI_PAGES = schema(page_id=BIGINT, month_year=TEXT, fetched_at=TIMESTAMP_NTZ, body=TEXT)

AFFILIATES = schema(
    aff_segment=TEXT,
    country_code=TEXT,
    created_at=TEXT,
    email=TEXT,
    first_name=TEXT,
    id=BIGINT,
    last_name=TEXT,
    legal_type=TEXT,
    manager_id=BIGINT,
    phone=TEXT,
    preferable_locale=TEXT,
    program=TEXT,
    site_id=BIGINT,
    supported_language=TEXT,
    ui_language=TEXT,
    user_type=TEXT,
)

AFFILIATE_ROI = schema(
    month=TEXT,
    affiliate_id=BIGINT,
    hits=BIGINT,
    uniques=BIGINT,
    installs=BIGINT,
    registrations=BIGINT,
    ftd=BIGINT,
    pnl=DOUBLE,
    in_out=DOUBLE,
    our_profit=DOUBLE,
    aff_profit=DOUBLE,
    roi=DOUBLE,
    roas=DOUBLE,
    clicks=BIGINT,
    deposit_count=BIGINT,
    deposit_sum=DOUBLE,
)
