"""SQL over named tables."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

# Registering the views and analysing the query happen as one step, so that
# threads sharing a session cannot swap each other's tables in between.
_REGISTER_AND_ANALYSE = threading.Lock()


def run_sql(spark: SparkSession, query: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Register each DataFrame as a session view under its name and answer ``query``.

    The query is analysed at once, so the returned DataFrame keeps its inputs
    even if the views are later replaced.
    """
    with _REGISTER_AND_ANALYSE:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query)
