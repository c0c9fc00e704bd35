"""Writers: replaced tables, snapshot-partitioned datasets and reports.

Every writer overwrites its target as a whole and returns the table read
back from storage, so downstream steps start from the stored files instead of
recomputing the lineage that produced them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_PARTITIONS = ["snapshot_range", "snapshot_time"]


def read_parquet_dataset(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a stored dataset; an explicit schema keeps partition columns as text."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_table_replace(
    df: DataFrame, path: str | None = None, table: str | None = None, jdbc: dict | None = None
) -> DataFrame:
    """Replace a table with ``df`` (schema included) and read it back.

    The target is a Parquet folder (``path``), a catalog table (``table``), or
    a table in a database reached over JDBC (``table`` plus ``jdbc`` holding
    ``url`` and connection properties; rows go in batches of ``batchsize``).
    """
    spark = df.sparkSession
    if jdbc is not None:
        props = {k: str(v) for k, v in jdbc.items() if k != "url"}
        props.setdefault("batchsize", "10000")
        df.write.mode("overwrite").option("truncate", "false").jdbc(jdbc["url"], table, properties=props)
        return spark.read.jdbc(jdbc["url"], table, properties=props)
    if table is not None:
        df.write.mode("overwrite").format("parquet").saveAsTable(table)
        return spark.table(table)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table_query(spark: SparkSession, sql: str, jdbc: dict | None = None) -> DataFrame:
    """The result of a SQL query over stored tables: Spark's catalog, or a database over JDBC."""
    if jdbc is None:
        return spark.sql(sql)
    reader = spark.read.format("jdbc").option("url", jdbc["url"]).option("query", sql)
    for key, value in jdbc.items():
        if key != "url":
            reader = reader.option(key, str(value))
    return reader.load()


def write_snapshot_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` partitioned by snapshot range and time and read it back.

    The rebalance hint asks adaptive execution for evenly sized output
    partitions clustered by snapshot folder, splitting a folder that is too
    large instead of funnelling it through one task, and merging tiny ones.
    """
    (
        df.hint("rebalance", *SNAPSHOT_PARTITIONS)
        .write.mode(mode)
        .partitionBy(*SNAPSHOT_PARTITIONS)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned report and read it back."""
    return write_table_replace(df, path)
