"""Reading a table or query result from an operational database.

Spark's JDBC source does the work; with a numeric partition column and its
bounds, `num_partitions` tasks each read one key range in parallel.
Credentials are supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, options: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Load `table_or_query` (a table name, or a SELECT when it starts with one).

    Without a partition column the read is a single task; give one for large
    tables so the key range is split across `num_partitions` tasks.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    text = table_or_query.strip()
    if text.lower().startswith("select"):
        if partition_column:
            reader = reader.option("dbtable", f"({text}) AS q")
        else:
            return reader.option("query", text).load()
    else:
        reader = reader.option("dbtable", text)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism)))
    return reader.load()


def copy_to_lake(spark: SparkSession, url: str, table_or_query: str, target: str,
                 **kwargs) -> DataFrame:
    """Read from the database in parallel and write the result as Parquet at `target`."""
    df = read_jdbc(spark, url, table_or_query, **kwargs)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
