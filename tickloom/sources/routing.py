"""Write multiple tables in a single pass over a shared input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_routed(
    df: DataFrame,
    target_table: Column,
    columns_by_table: Mapping[str, Sequence[str]],
    path: str,
) -> dict[str, DataFrame]:
    """Route each row by `target_table` to a new partition `<path>/table=<name>`, and read the tables back.

    `columns_by_table` lists each table's columns. All other columns are written as null, which takes no space.
    """

    def nullify_if_unused(name: str) -> Column:
        tables_with_column = [
            table for table, columns in columns_by_table.items() if name in columns
        ]
        return F.when(F.col("table").isin(tables_with_column), F.col(name)).alias(name)

    all_columns = dict.fromkeys(
        name for columns in columns_by_table.values() for name in columns
    )
    routed_df = df.withColumn("table", target_table).select(
        *map(nullify_if_unused, all_columns), "table"
    )
    routed_df.write.partitionBy("table").parquet(path)
    stored_df = df.sparkSession.read.schema(routed_df.schema).parquet(path)
    return {
        name: stored_df.filter(F.col("table") == name).select(*cols)
        for name, cols in columns_by_table.items()
    }
