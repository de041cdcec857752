"""Parse a platform's text export into the ticket schema.

Each line contains the ticket columns in schema order, tab-separated, with no quoting or trimming.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, split, when
from pyspark.sql.types import DataType, StructField

from ringtally.functions.clock import parse_time
from ringtally.functions.tickets import ZERO_DATE
from ringtally.schemas import BIGINT, INT, TEXT, TICKET, TIMESTAMP_NTZ
from ringtally.session import truncate_lineage

HEADER_LINE = 1
NULL_FIELD = "\\N"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files in ``path`` as export lines, numbered from 1 per file name.

    Large files are read in splits. Each line number is the position within the split plus the line
    count of the file's preceding splits, so no file has to be processed by a single task.
    """
    split_keys = ("file_name", "split_start")
    # Checkpoint because splits depend on the available cores, so a re-read could change row IDs.
    lines = truncate_lineage(
        spark.read.text(path, lineSep="\n").selectExpr(
            "_metadata.file_name",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS place",
            "value AS raw_line",
        )
    )
    window = Window.partitionBy("file_name").orderBy("split_start")
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("lines"), F.max("place").alias("last_place"))
        .select(
            *split_keys,
            (F.sum("lines").over(window) - col("last_place")).alias("shift"),
        )
    )
    return lines.join(offsets, [*split_keys], "left").selectExpr(
        "file_name", "place + shift AS line_no", "raw_line"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``reject_reason`` and the typed ticket columns, which are valid only when it is null.

    The reason is the first failed check among ``field_count``, ``bad_integer`` and
    ``bad_timestamp``. Parsing is strict: ``1.0``, ``+1`` and ``2024-02-30`` are all rejected.
    """
    raw_cols = {
        f"_text_{field.name}": _text(index, field) for index, field in enumerate(TICKET)
    }
    reject_reason_sql = f"""CASE
        WHEN _fields IS NULL OR size(_fields) <> {len(TICKET)} THEN 'field_count'
        WHEN {_any_cast_failed_sql(INT, BIGINT)} THEN 'bad_integer'
        WHEN {_any_cast_failed_sql(TIMESTAMP_NTZ)} THEN 'bad_timestamp' END"""
    return (
        lines.withColumn("_fields", split("raw_line", "\t"))
        .withColumns(raw_cols)
        .withColumns({field.name: _cast_field(field) for field in TICKET})
        .withColumn("reject_reason", expr(reject_reason_sql))
        .selectExpr(*lines.columns, "reject_reason", *TICKET.names)
    )


def _text(index: int, field: StructField) -> Column:
    """Return the field's raw text, converting null markers to null."""
    text = get("_fields", index)
    if field.name == "agent_id":
        # In this column the null marker means "no agent" and is used as a summary key value.
        return text
    null_markers = {TEXT: [NULL_FIELD], TIMESTAMP_NTZ: [NULL_FIELD, "", ZERO_DATE]}
    return when(~text.isin(null_markers.get(field.dataType, [NULL_FIELD, ""])), text)


def _cast_field(field: StructField) -> Column:
    text = col(f"_text_{field.name}")
    if field.dataType == TEXT:
        return text
    if field.dataType == TIMESTAMP_NTZ:
        return parse_time(text)
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(field.dataType))


def _any_cast_failed_sql(*data_types: DataType) -> str:
    names = (field.name for field in TICKET if field.dataType in data_types)
    return " OR ".join(
        f"(_text_{name} IS NOT NULL AND {name} IS NULL)" for name in names
    )
