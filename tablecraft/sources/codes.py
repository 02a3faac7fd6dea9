"""The fixed code tables of the taxi data and a builder for them.

The three tables are tiny and fixed in size, so joins against them are always
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Taxi vendor ids and names.
VENDOR_CODES = [
    (1, "Creative Mobile Technologies, LLC"),
    (2, "VeriFone Inc"),
]

# Taxi rate code ids and names.
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
]

# Taxi payment type ids and names.
PAYMENT_CODES = [
    (1, "Credit card"),
    (2, "Cash"),
    (3, "No charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]


def code_table(spark: SparkSession, rows: list[tuple[int, str]], id_type: str = "bigint") -> DataFrame:
    """An ``(id, name)`` table from literal rows, marked for broadcast.

    The rows are literals in the plan, which Spark folds into a local table,
    so no Python data source takes part in the query.
    """
    literal = F.array(*[F.struct(F.lit(i).cast(id_type).alias("id"), F.lit(n).alias("name")) for i, n in rows])
    return F.broadcast(spark.range(1).select(F.inline(literal)))
