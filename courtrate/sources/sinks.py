"""Writers: catalog tables, partitioned folders, CSV and plain text.

Every writer replaces its target whole, so a rerun never leaves rows of an
earlier run behind. A table changes only after all of its new data is written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Types of the columns that tables are partitioned by. Folder names alone would turn league 007 into 7.
PARTITION_TYPES = {"league": "string", "year": "int", "file_name": "string", "batch_id": "bigint"}


def table_location(spark: SparkSession, name: str) -> str:
    """Storage folder of a table: inside the folder of its database, the current one unless named."""
    *database, table = name.split(".")
    home = spark.catalog.getDatabase(database[0] if database else spark.catalog.currentDatabase())
    return f"{home.locationUri.rstrip('/')}/{table}"


def cluster_for_partitions(df: DataFrame, partition_by) -> DataFrame:
    """Gather the rows of each output partition before a partitioned write.

    Without this every task writes a file into every partition folder it
    touches. Adaptive execution splits a large partition over several tasks.
    """
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def current_location(spark: SparkSession, name: str) -> str:
    """Where the data of a table lies now: a replaced table has a folder of its own."""
    if spark.catalog.tableExists(name):
        for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect():
            return row["data_type"]
    return table_location(spark, name)


def replace_tables(tables: dict[str, DataFrame], partition_by=()) -> None:
    """Create or replace catalog tables together.

    All data is written to new folders first, and only then do the tables point to
    them. So a stop while writing leaves every table as it was, and a query that
    reads an old version can finish. Folders of old versions are kept.
    """
    written = []
    for name, df in tables.items():
        folder = f"{table_location(df.sparkSession, name)}-{uuid.uuid4().hex}"
        writer = (cluster_for_partitions(df, partition_by) if partition_by else df).write
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(folder)
        written.append((df.sparkSession, name, df.schema, folder))
    for spark, name, schema, folder in written:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        register_table(spark, name, schema, partition_by, folder)


def write_table(df: DataFrame, name: str, partition_by=()) -> None:
    """Create or replace one catalog table."""
    replace_tables({name: df}, partition_by)


def rewrite_table(df: DataFrame, name: str) -> None:
    """Rewrite a table at its usual location, where a later session finds it without the catalog.

    For results that a stream computes again after a stop.
    """
    df.write.mode("overwrite").option("path", table_location(df.sparkSession, name)).saveAsTable(name)


def write_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV; NULL as an empty field, fields with a comma, quote or line break quoted.

    ``emptyValue`` is quoted so an empty string stays distinct from NULL, and
    doubles are written in Spark's shortest round-trip form.
    """
    (
        df.write.mode("overwrite")
        .option("header", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("quoteAll", "false")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def register_table(
    spark: SparkSession, name: str, schema: T.StructType, partition_by=(), location: str | None = None
) -> None:
    """Add a table at ``location``, or else at its usual one, to the catalog, unless it is there."""
    types = {f.name: f.dataType.simpleString() for f in schema} | {c: PARTITION_TYPES[c] for c in partition_by}
    columns = ", ".join(f"`{c}` {kind}" for c, kind in types.items())
    partitions = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    location = location or table_location(spark, name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {partitions} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def clear_partition(spark: SparkSession, name: str, partition: dict) -> None:
    """Replace one partition of a table by no rows."""

    def literal(value) -> str:
        if isinstance(value, str):
            return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        return "NULL" if value is None else str(value)

    spec = ", ".join(f"{c} = {literal(v)}" for c, v in partition.items())
    columns = [f for f in spark.table(name).schema if f.name not in partition]
    nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in columns)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")


def overwrite_partitions(df: DataFrame, name: str, partition_by, replaced: DataFrame | None = None) -> None:
    """Replace only some partitions of a partitioned table; create it if absent.

    These are the partitions present in ``df`` and those listed in ``replaced``,
    which are left empty when ``df`` has no rows for them.

    Rewriting whole partitions makes the write idempotent: replaying it with
    the same rows leaves the table unchanged, which is what makes streaming
    batches safe to re-run after a failure.
    """
    spark = df.sparkSession
    (
        cluster_for_partitions(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(current_location(spark, name))
    )
    register_table(spark, name, df.schema, partition_by)
    spark.catalog.recoverPartitions(name)
    if replaced is not None:
        emptied = replaced.select(*partition_by).subtract(df.select(*partition_by))
        for row in emptied.toLocalIterator():
            clear_partition(spark, name, row.asDict())
    spark.catalog.refreshTable(name)


def ensure_table(spark: SparkSession, name: str, partition_by=()) -> bool:
    """Register a table written by this library from its storage location if the catalog lost it.

    Returns whether the table exists afterwards.
    """
    if spark.catalog.tableExists(name):
        return True
    try:
        schema = spark.read.parquet(table_location(spark, name)).schema
    except AnalysisException:  # nothing stored there yet
        return False
    register_table(spark, name, schema, partition_by)
    return True


def table_or_none(spark: SparkSession, name: str, partition_by=()) -> DataFrame | None:
    """The table if the catalog or its storage location has it, else None."""
    return spark.table(name) if ensure_table(spark, name, partition_by) else None
