"""Agent dimension with SCD Type 2 name history, derived from tickets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, to_date

from ringtally.functions.aggregates import most_frequent
from ringtally.functions.tickets import has_agent
from ringtally.schemas import BIGINT, DATE, INT, TEXT, struct
from ringtally.sources.versioned import VersionedTable

AGENT_DIMENSION_SCHEMA = struct(
    agent_id=TEXT,
    version=INT,
    agent_name=TEXT,
    valid_from=DATE,
    valid_to=DATE,
    days_seen=BIGINT,
)


def agent_dimension_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the agent dimension table at ``path``."""
    return VersionedTable(spark, path, AGENT_DIMENSION_SCHEMA)


def build_name_history(tickets: DataFrame) -> DataFrame:
    """Return one row per agent and name version; ``valid_to`` is null for the current version.

    Each day uses its most frequent name, so an occasional misspelling does not create a version.
    The window functions run over one row per agent and day, not over individual tickets.
    """
    daily_names = (
        tickets.filter(has_agent())
        .dropna(subset=["start_time", "agent_name"])
        .groupBy("agent_id", to_date("start_time").alias("day"), "agent_name")
        .count()
        .groupBy("agent_id", "day")
        .agg(most_frequent("agent_name", "count").alias("agent_name"))
    )
    agent_window = Window.partitionBy("agent_id")
    name_changed = ~col("agent_name").eqNullSafe(
        lag("agent_name").over(agent_window.orderBy("day"))
    )
    return (
        daily_names.withColumn("renamed", name_changed)
        .withColumn(
            "version", count_if("renamed").over(agent_window.orderBy("day")).cast("int")
        )
        .groupBy("agent_id", "version", "agent_name")
        .agg(F.min("day").alias("valid_from"), count("*").alias("days_seen"))
        .withColumn(
            "valid_to", lead("valid_from").over(agent_window.orderBy("version"))
        )
        .select(*AGENT_DIMENSION_SCHEMA.names)
    )
