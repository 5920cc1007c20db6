"""Table layouts, keys and business constants shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Currency code that plays the reporting currency (stands in for USD).
REPORTING_CURRENCY = 420

# Transaction types that count toward the daily mart.
COUNTED_TYPES = (
    "c2a_incoming",
    "c2b_partner_incoming",
    "sbp_incoming",
    "sbp_outgoing",
    "transfer_incoming",
    "transfer_outgoing",
)

# Status steps of an operation, in the order they happen.
STATUS_ORDER = ("queued", "in_progress", "blocked", "done", "chargeback")

DONE = "done"
CHARGEBACK = "chargeback"

# Staging column limits, in characters.
MAX_ID_LENGTH = 60
MAX_TEXT_LENGTH = 30

TRANSFER_COLUMNS = (
    "operation_id",
    "account_number_from",
    "account_number_to",
    "currency_code",
    "country",
    "status",
    "transaction_type",
    "amount",
    "transaction_dt",
)

RATE_COLUMNS = ("date_update", "currency_code", "currency_code_with", "currency_code_div")

MART_COLUMNS = (
    "date_update",
    "currency_from",
    "amount_total",
    "cnt_transactions",
    "avg_transactions_per_account",
    "cnt_accounts_make_transactions",
)

TRANSFERS_SCHEMA = T.StructType(
    [
        T.StructField("operation_id", T.StringType()),
        T.StructField("account_number_from", T.LongType()),
        T.StructField("account_number_to", T.LongType()),
        T.StructField("currency_code", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("transaction_dt", T.TimestampNTZType()),
    ]
)

RATES_SCHEMA = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_code", T.IntegerType()),
        T.StructField("currency_code_with", T.IntegerType()),
        T.StructField("currency_code_div", T.DecimalType(5, 3)),
    ]
)

# The mart as it is stored: counts are int columns.
MART_SCHEMA = T.StructType(
    [
        T.StructField("date_update", T.TimestampNTZType()),
        T.StructField("currency_from", T.IntegerType()),
        T.StructField("amount_total", T.DecimalType(16, 2)),
        T.StructField("cnt_transactions", T.IntegerType()),
        T.StructField("avg_transactions_per_account", T.DecimalType(16, 2)),
        T.StructField("cnt_accounts_make_transactions", T.IntegerType()),
    ]
)

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


@dataclass(frozen=True)
class TableSpec:
    """What a stored table looks like and how it is laid out.

    ``key`` is the primary key, ``time_col`` the column whose date gives the
    ``day`` partition, ``spread_by`` the columns rows are hashed on across
    files, and ``lengths`` the character limits of string columns.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    time_col: str
    spread_by: tuple[str, ...]
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields)


TRANSFERS = TableSpec(
    name="transfers",
    schema=TRANSFERS_SCHEMA,
    key=("operation_id", "transaction_dt", "status"),
    time_col="transaction_dt",
    spread_by=("operation_id", "transaction_dt"),
    lengths={
        "operation_id": MAX_ID_LENGTH,
        "country": MAX_TEXT_LENGTH,
        "status": MAX_TEXT_LENGTH,
        "transaction_type": MAX_TEXT_LENGTH,
    },
)

RATES = TableSpec(
    name="rates",
    schema=RATES_SCHEMA,
    key=("currency_code", "currency_code_with", "date_update"),
    time_col="date_update",
    spread_by=("currency_code",),
)

MART = TableSpec(
    name="mart",
    schema=MART_SCHEMA,
    key=("date_update", "currency_from"),
    time_col="date_update",
    spread_by=("date_update", "currency_from"),
)

# The older account-based merge key for transfers: it leaves out status
# and includes both accounts.
TRANSFER_ACCOUNT_KEY = ("operation_id", "account_number_from", "account_number_to", "transaction_dt")
