"""Readers for tables referenced by catalog name or by path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ringtally.functions.tickets import DELETE_OP
from ringtally.schemas import DATE, INT, TICKET, TICKET_CHANGE, struct
from ringtally.sources.tables import conform
from ringtally.sources.versioned import VersionedTable, latest_version


def is_catalog_name(reference: str) -> bool:
    """Return True if ``reference`` has no slash, e.g. ``calls.tickets`` but not ``./tickets``."""
    return "/" not in reference


def read_table(spark: SparkSession, reference: str, schema: StructType) -> DataFrame:
    """Read a catalog table, Parquet path or versioned table, cast to ``schema`` by column name."""
    return _conform_to_schema(_open(spark, reference), reference, schema)


def read_ticket_table(spark: SparkSession, reference: str) -> DataFrame:
    """Read tickets as :func:`read_table` does, excluding those marked as deleted."""
    df = _open(spark, reference)
    if set(TICKET_CHANGE.names) <= set(df.columns):
        df = df.filter(col("op") != DELETE_OP)
    return _conform_to_schema(df, reference, TICKET)


def open_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open a non-empty versioned table, inferring its schema and partitioning from its files."""
    version = latest_version(spark, path)
    if not version.folders:
        raise ValueError(f"there is no table with rows at {path}")
    partition_by = version.folders[0].partition("/")[2].partition("=")[0] or None
    file_schema = spark.read.parquet(f"{path}/data/{version.folders[0]}").schema
    column_types = {field.name: field.dataType for field in file_schema}
    # Partition columns are either dates or integers.
    column_types[partition_by] = DATE if str(partition_by).endswith("date") else INT
    schema = struct(**{name: column_types[name] for name in version.columns})
    return VersionedTable(spark, path, schema, partition_by)


def _open(spark: SparkSession, reference: str) -> DataFrame:
    if is_catalog_name(reference):
        return spark.table(reference)
    version = latest_version(spark, reference)
    if not version.number:
        return spark.read.parquet(reference)
    if not version.folders:
        return spark.range(0).select(
            *(lit(None).alias(name) for name in version.columns)
        )
    return open_table(spark, reference).read()


def _conform_to_schema(df: DataFrame, reference: str, schema: StructType) -> DataFrame:
    available_cols = {name.lower() for name in df.columns}
    if missing_cols := [name for name in schema.names if name not in available_cols]:
        raise ValueError(f"{reference} lacks the columns {missing_cols}")
    return conform(df, schema)
