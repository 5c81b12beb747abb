"""Explicit input schemas. No schema is inferred, and every column is nullable."""

from pyspark.sql.types import (
    BinaryType,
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
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
BYTES = BinaryType()
TIME = TimestampNTZType()
AMOUNT = DecimalType(18, 2)
WHOLE_AMOUNT = DecimalType(18, 0)
TOTAL = DecimalType(28, 2)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRANSACTION = schema(
    trans_id=LONG,
    trans_date=TIME,
    amt=AMOUNT,
    card_num=TEXT,
    oper_type=TEXT,
    oper_result=TEXT,
    terminal=TEXT,
    file_date=DATE,
)
CARD = schema(card_num=TEXT, account_num=TEXT, create_dt=TIME, update_dt=TIME)
ACCOUNT = schema(
    account_num=TEXT, valid_to=TIME, client=TEXT, create_dt=TIME, update_dt=TIME
)
CLIENT = schema(
    client_id=TEXT,
    last_name=TEXT,
    first_name=TEXT,
    patronymic=TEXT,
    date_of_birth=TIME,
    passport_num=TEXT,
    passport_valid_to=TIME,
    phone=TEXT,
)
SOURCE_CLIENT = schema(CLIENT, create_dt=TIME)
TERMINAL = schema(
    terminal_id=TEXT, terminal_type=TEXT, terminal_city=TEXT, terminal_address=TEXT
)
BLACKLIST_ENTRY = schema(entry_dt=DATE, passport_num=TEXT)
VALIDITY = schema(effective_from=TIME, effective_to=TIME, deleted_flg=INT)
LANDED_FILE = schema(file_path=TEXT, landed_at=TIME, content=BYTES)

SOURCE_TABLES = {
    "card_transactions": TRANSACTION,
    "cards": CARD,
    "accounts": ACCOUNT,
    "client_snapshots": schema(SOURCE_CLIENT, snapshot_date=DATE),
    "terminal_snapshots": schema(TERMINAL, snapshot_date=DATE),
    "blacklist_snapshots": schema(BLACKLIST_ENTRY, snapshot_date=DATE),
    "terminal_history": schema(TERMINAL, VALIDITY),
    "landing_files": LANDED_FILE,
    "fraud_labels": schema(trans_id=LONG, is_fraud=INT, decided_dt=DATE),
}
