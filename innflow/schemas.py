"""Explicit schemas for the raw tables, for readers that cannot or should not infer one."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
MONEY = DecimalType(12, 2)
TIMESTAMP = TimestampType()


def struct(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


GUESTS = struct(
    id=STRING,
    guest_number=STRING,
    first_name=STRING,
    last_name=STRING,
    email=STRING,
    phone=STRING,
    nationality_code=STRING,
    birth_date=STRING,
    loyalty_code=STRING,
    classifications=ArrayType(STRING),
    guest_options=ArrayType(STRING),
    address=struct(
        line1=STRING,
        city=STRING,
        country_name=STRING,
        geo=struct(latitude=DoubleType(), longitude=DoubleType()),
    ),
    notes=STRING,
    created_utc=STRING,
    updated_utc=STRING,
    landed_at=TIMESTAMP,
)

RESERVATIONS = struct(
    id=STRING,
    branch_code=STRING,
    service_id=STRING,
    customer_id=STRING,
    booking_state=STRING,
    adult_count=INT,
    amount=struct(currency=STRING, gross_value=MONEY),
    notes=STRING,
    start_utc=STRING,
    end_utc=STRING,
    created_utc=STRING,
    updated_utc=STRING,
    landed_at=TIMESTAMP,
)

API_RESPONSES = struct(
    response_id=BIGINT,
    request_id=BIGINT,
    branch_code=STRING,
    entity=STRING,
    attempt=INT,
    http_status=INT,
    body=STRING,
    landed_at=TIMESTAMP,
)

SIGNUP_FORMS = struct(
    fill_id=BIGINT,
    email=STRING,
    first_name=STRING,
    last_name=STRING,
    marketing_optin_2=STRING,
    account_hash=STRING,
    device_hash=STRING,
    epoch_time=BIGINT,
    received_at=TIMESTAMP,
)

QUIZ_FORMS = struct(
    fill_id=BIGINT,
    email=STRING,
    phone_number=STRING,
    marketing_consent=STRING,
    sms_opt_in=STRING,
    is_unsubscribed=INT,
    session_key=STRING,
    epoch_time=BIGINT,
    received_at=TIMESTAMP,
)

LANDED_FILES = struct(
    object_key=STRING, size_bytes=BIGINT, last_modified=TIMESTAMP, file_text=STRING
)

SCHEMAS = {
    "guests": GUESTS,
    "reservations": RESERVATIONS,
    "api_responses": API_RESPONSES,
    "signup_forms": SIGNUP_FORMS,
    "quiz_forms": QUIZ_FORMS,
    "landed_files": LANDED_FILES,
}

# The arrival timestamp column of each raw table.
ARRIVAL_COLUMNS = {
    "guests": "landed_at",
    "reservations": "landed_at",
    "api_responses": "landed_at",
    "signup_forms": "received_at",
    "quiz_forms": "received_at",
    "landed_files": "last_modified",
}
