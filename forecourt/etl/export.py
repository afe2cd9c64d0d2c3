"""Export layers for bulk loading into a database, with control totals for reconciliation.

Each table has a DDL file `<name>.sql` and a folder `<name>` of UTF-8 CSV files with headers. As
bulk loaders expect, nulls are written as empty fields and empty strings as quoted empty fields.
"""

from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from forecourt import schemas
from forecourt.session import run_concurrently
from forecourt.sources import filesystem
from forecourt.sources.csv_feed import (
    FILE_OPTIONS,
    PARSING_OPTIONS,
    RECORDS_PER_FILE,
    WRITING_OPTIONS,
)
from forecourt.sources.definitions import LAYERS
from forecourt.sources.tables import Versions

_CSV_OPTIONS = {**FILE_OPTIONS, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_TOTAL_TYPE = "decimal(38,2)"


def export_layers(folder: str, **layers: DataFrame) -> DataFrame:
    """Export the named layers to a new version under `folder`, and return its stored manifest.

    Nothing is written if a row violates a constraint. The previous export is replaced only after
    the new one has been read back successfully.
    """
    spark = next(iter(layers.values())).sparkSession
    run_concurrently(
        spark, *[partial(LAYERS[name].check, rows) for name, rows in layers.items()]
    )
    versions = Versions(spark, folder)
    path = versions.unused()
    writes = [partial(_write_table, path, name, rows) for name, rows in layers.items()]
    manifest = reduce(
        DataFrame.union, map(_profile_columns, layers, run_concurrently(spark, *writes))
    )
    manifest.hint("rebalance").write.parquet(f"{path}/manifest")
    versions.publish(path)
    versions.expire(keep=0)
    return spark.read.schema(manifest.schema).parquet(f"{path}/manifest")


def _write_table(path: str, name: str, rows: DataFrame) -> DataFrame:
    """Write a table's DDL and CSV files, and return a DataFrame that reads the data back."""
    spark, table = rows.sparkSession, LAYERS[name]
    ddl = f"{table.create_statement(name)};\n"
    filesystem.write_file(spark, f"{path}/{name}.sql", ddl.encode())
    writer = rows.select(*table.schema.names).write.options(
        **_CSV_OPTIONS, **WRITING_OPTIONS
    )
    writer.options(emptyValue='""', maxRecordsPerFile=RECORDS_PER_FILE).csv(
        f"{path}/{name}"
    )
    # The parser substitutes `nullValue` for empty fields, so use a sentinel absent from the data.
    reader = spark.read.schema(table.schema).options(**_CSV_OPTIONS, **PARSING_OPTIONS)
    return reader.csv(
        f"{path}/{name}", multiLine=True, nullValue=uuid4().hex, mode="FAILFAST"
    )


def _profile_columns(name: str, rows: DataFrame) -> DataFrame:
    """Return each column's constraints, counts and control total.

    The control total is the sum of the values for numeric columns and of the lengths for strings.
    """
    table = LAYERS[name]

    def control_amount(field: StructField) -> Column:
        if isinstance(field.dataType, NumericType):
            return F.zeroifnull(field.name)
        is_text = field.dataType == schemas.TEXT
        return F.zeroifnull(F.char_length(field.name)) if is_text else F.lit(None)

    def to_unpivot_struct(field: StructField) -> Column:
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.col(field.name).cast("string").alias("value"),
            control_amount(field).cast(_TOTAL_TYPE).alias("amount"),
        )

    # Add an all-null row with zero weight so the manifest lists every column of an empty table.
    dummy_row = rows.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(0).alias("weight")
    )
    weighted = rows.withColumn("weight", F.lit(1)).unionByName(
        dummy_row, allowMissingColumns=True
    )
    value_counts = (
        weighted.select(
            "weight", F.inline(F.array(*map(to_unpivot_struct, table.schema)))
        )
        .groupBy("column_name", "value")
        .agg(F.sum("weight").alias("count"), F.sum("amount").alias("amount"))
    )
    column = F.col("column_name")
    limits = [
        F.when(column == col_name, limit)
        for col_name, limit in table.max_lengths.items()
    ]
    return value_counts.groupBy(F.lit(name).alias("table_name"), column).agg(
        (column == table.primary_key).alias("primary_key"),
        column.isin(list(table.unique)).alias("unique_key"),
        F.coalesce(*limits, F.lit(None).cast("int")).alias("max_length"),
        F.sum("count").alias("row_count"),
        F.expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
        F.count("value").alias("distinct_count"),
        F.sum("amount").alias("control_total"),
    )
