"""CSV export of daily campaign metrics for the dashboard tool, partitioned by client."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ringtally.operators.clients import with_client_name
from ringtally.operators.summary import roll_up
from ringtally.schemas import BIGINT, DATE, TEXT, struct
from ringtally.sources.published import PublishedFolder

_KEY_SCHEMA = struct(
    client_id=BIGINT, call_date=DATE, campaign_name=TEXT, direction=TEXT
)
EXTRACT_SCHEMA = struct(
    _KEY_SCHEMA,
    client_name=TEXT,
    total_calls=BIGINT,
    total_answered=BIGINT,
    handle_time_sum=BIGINT,
    handle_time_count=BIGINT,
)

# Escape quotes by doubling and preserve whitespace. Null is an empty field; an empty string is "".
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def extract_table(spark: SparkSession, path: str) -> PublishedFolder:
    """Return the export table at ``path``, holding only the latest export's client partitions."""
    # Spark also reads a quoted empty string as null unless nullValue is set to something else.
    null_sentinel = uuid.uuid4().hex
    return PublishedFolder(
        spark,
        path,
        EXTRACT_SCHEMA,
        partition_by="client_id",
        file_format="csv",
        write_options=_CSV_OPTIONS,
        read_options=_CSV_OPTIONS | {"multiLine": "true", "nullValue": null_sentinel},
    )


def export_daily_figures(
    measures: DataFrame, clients: DataFrame, target: PublishedFolder
) -> None:
    """Overwrite the export with calls and handle time per client, day, campaign and direction."""
    daily_metrics = with_client_name(roll_up(measures, _KEY_SCHEMA.names), clients)
    target.replace(daily_metrics.select(*EXTRACT_SCHEMA.names))
