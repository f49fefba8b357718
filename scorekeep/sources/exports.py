"""Partitioned Parquet exports that are published under a table name."""

from pyspark.sql import DataFrame

from scorekeep.session import make_unique_name
from scorekeep.sources.tables import to_sql_literal

EXPORT_MARKER = "The latest edition of an export."


def publish_export(
    df: DataFrame, table: str, output_dir: str, partition_by: str
) -> DataFrame:
    """Export `df` partitioned by `partition_by` and return the published data.

    Each run writes a new version under `output_dir`, registers it as an external table, and then
    points the view `table` at it. Readers see a complete version even if a run fails partway.
    Cleanup of older versions is left to the storage retention policy.
    """
    spark = df.sparkSession
    catalog = spark.catalog
    if (
        catalog.tableExists(table)
        and catalog.getTable(table).description != EXPORT_MARKER
    ):
        raise ValueError(f"{table} exists and is not an export")
    version = make_unique_name("edition")
    versioned_table = f"{table}__{version}"
    location = f"{output_dir.rstrip('/')}/{version}"
    df.write.partitionBy(partition_by).parquet(location)
    schema_ddl = ", ".join(f"`{column}` {data_type}" for column, data_type in df.dtypes)
    spark.sql(
        f"CREATE TABLE {versioned_table} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({partition_by}) LOCATION {to_sql_literal(location)}"
    )
    catalog.recoverPartitions(versioned_table)
    select_list = ", ".join(f"`{column}`" for column in df.columns)
    spark.sql(
        f"CREATE OR REPLACE VIEW {table} COMMENT {to_sql_literal(EXPORT_MARKER)} "
        f"AS SELECT {select_list} FROM {versioned_table}"
    )
    return spark.table(table)
