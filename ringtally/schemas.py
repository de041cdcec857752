"""Explicit schemas for the input tables and the hourly summary."""

from pyspark.sql.types import (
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

from ringtally.functions.ranges import (
    ALL_RANGES,
    COARSE_RANGES,
    FINE_RANGES,
    AbandonRange,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MEAN_DECIMAL = DecimalType(38, 6)


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema containing only the named fields of ``schema``."""
    return StructType([schema[name] for name in names])


TICKET = struct(
    client_id=BIGINT,
    create_date=TIMESTAMP_NTZ,
    start_time=TIMESTAMP_NTZ,
    answer_time=TEXT,
    end_time=TIMESTAMP_NTZ,
    queue_date=TIMESTAMP_NTZ,
    queue_answer=TEXT,
    source_number=TEXT,
    status=TEXT,
    campaign_id=BIGINT,
    campaign_name=TEXT,
    direction=TEXT,
    agent_id=TEXT,
    agent_name=TEXT,
    talk_time=INT,
    queue_time=INT,
    ring_time=INT,
    is_answered=INT,
    marker_type=TEXT,
    post_call_time=INT,
    typification_code=TEXT,
    typification_desc=TEXT,
)
CLIENT = struct(client_id=BIGINT, name=TEXT)
CALL_LOG = struct(fecha=TIMESTAMP_NTZ, estado=TEXT, duracion_segundos=INT)
TICKET_CHANGE = struct(
    struct(change_id=BIGINT, ticket_id=BIGINT, op=TEXT, changed_at=TIMESTAMP_NTZ),
    TICKET,
)
AGENT_EVENT = struct(agent_id=TEXT, event_type=TEXT, event_time=TIMESTAMP_NTZ)
LINE_ID = struct(file_name=TEXT, line_no=BIGINT)
EXPORT_LINE = struct(LINE_ID, raw_line=TEXT)

# Partition column name for tables that are partitioned by the date of a timestamp column.
DATE_COLUMN_BY_TIME_COLUMN = {
    "start_time": "call_date",
    "create_date": "arrival_date",
    "fecha": "fecha_llamada",
}

_SUMMARY_KEY_SCHEMA = struct(
    client_id=BIGINT,
    direction=TEXT,
    marker_type=TEXT,
    agent_id=TEXT,
    agent_name=TEXT,
    campaign_name=TEXT,
    call_date=DATE,
    call_hour=INT,
)
SUMMARY_KEY = tuple(_SUMMARY_KEY_SCHEMA.names)
LABEL_COLUMNS = ("agent_name", "campaign_name")


def _summary_layout(ranges: tuple[AbandonRange, ...]) -> StructType:
    return struct(
        _SUMMARY_KEY_SCHEMA,
        total_calls=BIGINT,
        total_answered=BIGINT,
        total_unanswered=BIGINT,
        **{bucket.column: BIGINT for bucket in ranges},
        avg_handle_time_sec=MEAN_DECIMAL,
        avg_after_call_work_sec=MEAN_DECIMAL,
    )


# Columns populated by a full load.
FINE_SUMMARY = _summary_layout(FINE_RANGES)
# Columns populated by an incremental load.
COARSE_SUMMARY = _summary_layout(COARSE_RANGES)
# Schema of the target table shared by both loads.
STORED_SUMMARY = _summary_layout(ALL_RANGES)
_AVERAGE_COMPONENTS = struct(
    handle_time_sum=BIGINT, handle_time_count=BIGINT, acw_sum=BIGINT, acw_count=BIGINT
)
# STORED_SUMMARY plus the sum and count for each average, so that rows can be rolled up exactly.
ADDITIVE_SUMMARY = struct(STORED_SUMMARY, _AVERAGE_COMPONENTS)
# Maintained by the ticket stream: the coarse ranges plus running totals updated by each batch.
LIVE_SUMMARY = struct(COARSE_SUMMARY, _AVERAGE_COMPONENTS)
