"""Appending a DataFrame to a database table over JDBC.

The caller supplies the URL, driver class, TLS options and credentials; none
are kept here. Rows are written by the executors in parallel, one connection
per partition, so ``num_partitions`` bounds the load on the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    mode: str = "append",
    num_partitions: int | None = None,
    batch_size: int = 10000,
) -> None:
    """Append (or otherwise write) ``df`` to ``table`` at ``url``."""
    props = {"batchsize": str(batch_size)}
    props.update(properties or {})
    if num_partitions is not None:
        props["numPartitions"] = str(num_partitions)
    df.write.mode(mode).jdbc(url, table, properties=props)
