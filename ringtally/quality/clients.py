"""Referential integrity checks between the tickets and the client dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit


def check_client_ids(tickets: DataFrame, clients: DataFrame) -> DataFrame:
    """Classify every client ID in either table and count the extra rows from join fan-out."""
    account_counts = clients.groupBy("client_id").agg(
        count("*").alias("account_rows"), count_distinct("name").alias("distinct_names")
    )
    ticket_counts = tickets.groupBy("client_id").agg(count("*").alias("ticket_rows"))
    count_cols = ("account_rows", "ticket_rows", "distinct_names")
    return (
        account_counts.unionByName(ticket_counts, allowMissingColumns=True)
        .groupBy("client_id")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols))
        .selectExpr(
            "*",
            "if(client_id IS NULL, 0, ticket_rows * greatest(account_rows - 1, 0)) AS extra_rows",
            """CASE
                WHEN client_id IS NULL THEN 'no_id'
                WHEN account_rows = 0 THEN 'unknown'
                WHEN account_rows > 1 THEN 'repeated'
                WHEN ticket_rows = 0 THEN 'unused'
                ELSE 'ok' END AS finding""",
        )
    )
