"""Readers for a data directory that stores each input table as ``<name>.parquet``.

Every table is read with its declared schema: no Spark job is needed for schema inference, unknown
columns are ignored, and a type mismatch fails at scan time. The jobs take DataFrames, so a catalog
or JDBC table can be used instead by passing it through :func:`conform`.

A table may be a single file, a directory of files, or a date-partitioned directory as written by
:func:`write_by_date`. A partitioned table also exposes its date column, which jobs use for
partition pruning.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date
from pyspark.sql.types import StructType

from ringtally import schemas
from ringtally.sources.files import Folder


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the call tickets: one row per call, with no id column."""
    return _read(spark, data_dir, "call_tickets", schemas.TICKET)


def read_agency_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the calls handled by staffing agency agents, which appear in no other ticket table."""
    return _read(spark, data_dir, "agency_tickets", schemas.TICKET)


def read_all_agents_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the in-house and agency tickets."""
    in_house_df = read_tickets(spark, data_dir)
    agency_df = read_agency_tickets(spark, data_dir)
    return in_house_df.select(*schemas.TICKET.names).union(
        agency_df.select(*schemas.TICKET.names)
    )


def read_agent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the agent events: one row per login or logout."""
    return _read(spark, data_dir, "agent_logins", schemas.AGENT_EVENT)


def read_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the client dimension. Client ids are not necessarily unique."""
    return _read(spark, data_dir, "client_accounts", schemas.CLIENT)


def read_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the call log: the timestamp, status and duration of each call."""
    return _read(spark, data_dir, "call_log", schemas.CALL_LOG)


def read_stored_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the hourly summary written by earlier loads."""
    return _read(spark, data_dir, "stored_summary", schemas.STORED_SUMMARY)


def read_ticket_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CDC feed of ticket inserts, updates and deletes."""
    return _read(spark, data_dir, "ticket_changes", schemas.TICKET_CHANGE)


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered text lines of a platform's ticket export files."""
    return _read(spark, data_dir, "ticket_export", schemas.EXPORT_LINE)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to a declared schema, keeping its date partition column if present.

    Invalid timestamp strings, such as the all-zero date, become null.
    """
    cast_cols = [
        (
            F.col(field.name).try_cast(field.dataType)
            if field.dataType == schemas.TIMESTAMP_NTZ
            else F.col(field.name).cast(field.dataType)
        )
        for field in schema
    ]
    date_cols = [
        col
        for time_col, col in schemas.DATE_COLUMN_BY_TIME_COLUMN.items()
        if time_col in schema.names
    ]
    return df.select(*cast_cols, *(col for col in date_cols if col in df.columns))


def write_by_date(
    df: DataFrame, time_col: str, path: str, append: bool = False
) -> None:
    """Create or append to an input table partitioned by the date of ``time_col``."""
    date_col = schemas.DATE_COLUMN_BY_TIME_COLUMN[time_col]
    if append and not Folder(df.sparkSession, path).names(f"{date_col}=*"):
        raise ValueError(f"{path} is not a table partitioned by {date_col}")
    dated_df = df.withColumn(date_col, to_date(time_col))
    dated_df.hint("rebalance", date_col).write.partitionBy(date_col).parquet(
        path, "append" if append else None
    )


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
