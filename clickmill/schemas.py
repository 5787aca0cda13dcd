"""Schema definitions for the warehouse tables.

All timestamps are UTC and stored without a time zone, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
ID = LongType()
AMOUNT = DoubleType()
TIME = TimestampNTZType()
DATE = DateType()
FLAG = BooleanType()
COUNT = LongType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


EVENT_COLUMN_TYPES = {
    "event_time": TIME,
    "event_type": TEXT,
    "product_id": ID,
    "category_id": ID,
    "category_code": TEXT,
    "brand": TEXT,
    "price": AMOUNT,
    "user_id": ID,
    "user_session": TEXT,
}
EVENT_COLUMNS = tuple(EVENT_COLUMN_TYPES)

# Types accepted for raw input columns: string, or a type that represents the values losslessly.
_LOSSLESS_TYPES = {
    TEXT: (),
    ID: (IntegralType,),
    AMOUNT: (NumericType,),
    TIME: (TimestampType, TimestampNTZType),
}
ACCEPTED_RAW_TYPES = {
    name: (StringType, *_LOSSLESS_TYPES[dtype])
    for name, dtype in EVENT_COLUMN_TYPES.items()
}

# An event or fact with a null in any of these columns is unusable downstream.
CRITICAL_EVENT_COLUMNS = ("event_time", "user_id", "product_id")
CRITICAL_FACT_COLUMNS = ("event_id", "user_id", "event_time")

RAW = table(**dict.fromkeys(EVENT_COLUMNS, TEXT))
BRONZE = table(**dict.fromkeys(EVENT_COLUMNS, TEXT), ingestion_date=DATE)
QUARANTINE = table(
    **dict.fromkeys(EVENT_COLUMNS, TEXT), ingestion_date=DATE, reasons=TEXT
)
SILVER = table(**EVENT_COLUMN_TYPES, event_date=DATE)
USER_ACTIVITY = table(user_id=ID, event_time=TIME)
USERS = table(user_id=ID, first_event_date=DATE, first_event_ts=TIME)
CATEGORIES = table(
    category_id=ID, category_code=TEXT, category_l1=TEXT, category_l2=TEXT
)
PRODUCTS = table(
    product_sk=ID,
    product_id=ID,
    category_id=ID,
    brand=TEXT,
    price=AMOUNT,
    valid_from=TIME,
    valid_to=TIME,
    is_current=FLAG,
)
FACTS = table(
    event_id=TEXT,
    user_id=ID,
    product_sk=ID,
    event_time=TIME,
    event_type=TEXT,
    price_at_event=AMOUNT,
    user_session=TEXT,
    event_date=DATE,
)

LOG_LINES = table(site=TEXT, line_no=COUNT, line=TEXT)
REPORTS = table(file_name=TEXT, body=TEXT)
RUNS = table(
    site=TEXT,
    job_name=TEXT,
    start_time=TIME,
    end_time=TIME,
    duration_seconds=AMOUNT,
    status=TEXT,
    rows_processed=COUNT,
    error_message=TEXT,
)
CHECK_RESULTS = table(
    file_name=TEXT,
    entry_no=IntegerType(),
    stage=TEXT,
    generated_at=TIME,
    check_name=TEXT,
    passed=FLAG,
    checked_rows=COUNT,
    stored_verdict=FLAG,
    verdict=FLAG,
)

# The tables in a data directory, each stored as <name>.parquet.
DATA_FOLDER_SCHEMAS = {
    "export_lines": table(file_name=TEXT, line_no=COUNT, line=TEXT),
    "landed_events": RAW,
    "bronze_events": BRONZE,
    "silver_events": SILVER,
    "gold_users": USERS,
    "gold_categories": CATEGORIES,
    "gold_products": PRODUCTS,
    "gold_facts": FACTS,
    "run_log_lines": LOG_LINES,
    "quality_reports": REPORTS,
}

# Maps each Gold table to its name in a data directory.
STORED_GOLD_NAMES = {
    "dim_users": "gold_users",
    "dim_categories": "gold_categories",
    "dim_products_scd2": "gold_products",
    "fact_events": "gold_facts",
}
