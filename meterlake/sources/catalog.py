"""Register stored tables in the Spark catalog."""

from __future__ import annotations

from meterlake.sources.storage import as_uri
from meterlake.sources.tables import Table


def register(table: Table, table_name: str) -> None:
    """Register ``table`` as the external table ``table_name``, replacing any existing entry.

    A compatible external table only has its location updated, so it stays available to readers.
    Any other table with that name is dropped and recreated.
    """
    spark = table.spark
    sql_params = {"name": table_name}
    location = table.path.replace("\\", "\\\\").replace("'", "\\'")
    if _is_compatible(table, table_name):
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION '{location}'", sql_params
        )
    else:
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", sql_params)
        partition_cols = ", ".join(table.partition_by)
        spark.sql(
            f"""CREATE TABLE IDENTIFIER(:name) ({table.schema().toNullable().toDDL()})
                USING {table.format} {partition_cols and f"PARTITIONED BY ({partition_cols})"}
                LOCATION '{location}'""",
            sql_params,
        )
    if table.partition_by:
        spark.catalog.recoverPartitions(table_name)
    spark.catalog.refreshTable(table_name)


def _is_compatible(table: Table, table_name: str) -> bool:
    """Return whether ``table_name`` is an external table with the format and columns of ``table``.

    Partitioned tables must also match on location, as ``SET LOCATION`` does not update partitions.
    """
    spark = table.spark
    if not spark.catalog.tableExists(table_name):
        return False
    metadata_rows = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": table_name}
    ).collect()
    metadata = {row.col_name: row.data_type for row in metadata_rows}
    if (metadata.get("Type"), metadata.get("Provider")) != ("EXTERNAL", table.format):
        return False
    if table.partition_by and as_uri(spark, metadata["Location"]) != as_uri(
        spark, table.path
    ):
        return False
    expected_dtypes = {
        (field.name, field.dataType.simpleString()) for field in table.schema()
    }
    return set(spark.table(table_name).dtypes) == expected_dtypes
