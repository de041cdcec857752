"""Joins with the client dimension.

None of them forces a broadcast. Spark broadcasts the dimension while its size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join beyond that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ringtally.operators.calls import with_answer_flags
from ringtally.schemas import TICKET


def join_accounts(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    """Left join ``client_name`` onto tickets, producing one row per ticket and matching account."""
    accounts = clients.select("client_id", col("name").alias("client_name"))
    return tickets.join(accounts, "client_id", "left")


def call_level_view(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    """Return all tickets, enriched with answered/unanswered flags and the client name."""
    return with_answer_flags(
        join_accounts(tickets, clients).select("client_name", *TICKET.names)
    )


def with_client_name(df: DataFrame, clients: DataFrame) -> DataFrame:
    """Add ``client_name``, using the minimum name per client so duplicates cause no fan-out."""
    client_names = clients.groupBy("client_id").agg(F.min("name").alias("client_name"))
    return df.join(client_names, "client_id", "left")


def scale_by_account_count(
    totals: DataFrame, clients: DataFrame | None, columns: Sequence[str]
) -> DataFrame:
    """Scale ``columns`` to reproduce the fan-out of :func:`join_accounts`.

    The loads count a ticket once per account of its client. Multiplying the totals gives the same
    result without a ticket-level join. If ``clients`` is None, every ticket counts once.
    """
    if clients is None:
        return totals
    account_counts = clients.groupBy("client_id").agg(count("*").alias("_accounts"))
    return totals.join(account_counts, "client_id", "left").selectExpr(
        *(
            f"{name} * coalesce(_accounts, 1) AS {name}" if name in columns else name
            for name in totals.columns
        )
    )
