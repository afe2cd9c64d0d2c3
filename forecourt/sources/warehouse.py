"""Warehouse layers of the daily pipeline, registered in the catalog for use with `spark.sql`."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.sources import filesystem
from forecourt.sources.tables import Table, Versions


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"Not a usable table or namespace name: {name!r}")
    return f"`{name}`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable(Table):
    """A table whose catalog entry points to its current published version."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, name: str, keep: int
    ):
        super().__init__(spark, folder, schema, keep)
        self.name = name

    def create(self) -> None:
        """Register the table in the catalog if it is missing. Existing data is preserved."""
        location = self.versions.current()
        if location is None:
            location = f"{self.folder}/empty"
            filesystem.make_folder(self.spark, location)
        columns = ", ".join(
            f"{c.name} {c.dataType.simpleString()}" for c in self.schema
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) "
            f"USING parquet LOCATION {_quote_literal(location)}"
        )

    def _switch_to(self, version: str) -> None:
        super()._switch_to(version)
        if self.spark.catalog.tableExists(self.name):
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_quote_literal(version)}"
            )
        else:
            self.create()


class Warehouse:
    """A catalog namespace whose tables are stored under `root`, an absolute path or URI.

    Each table retains `keep_versions` previous versions in addition to its current one.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str, keep_versions: int = 1
    ):
        self.spark = spark
        self.keep_versions = keep_versions
        self.root = root.rstrip("/")
        self.namespace = _quote_identifier(namespace)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.namespace} LOCATION {_quote_literal(self.root)}"
        )
        self.staging = self.table("staging", schemas.STAGING)
        self.ods = self.table("ods", schemas.ODS)
        self.mart = self.table("mart", schemas.MART)
        self.quarantine = self.table("quarantine", schemas.QUARANTINE)

    def table(self, name: str, schema: StructType) -> CatalogTable:
        """Return a warehouse table. It is registered in the catalog on creation or first write."""
        qualified_name = f"{self.namespace}.{_quote_identifier(name)}"
        folder = f"{self.root}/{name}"
        return CatalogTable(
            self.spark, folder, schema, qualified_name, self.keep_versions
        )

    def create_layers(self) -> None:
        """Create the staging, ODS and mart tables if they do not exist."""
        for layer in (self.staging, self.ods, self.mart):
            layer.create()

    def register(self, *names: str) -> None:
        """Register each named table that has a published version but no catalog entry."""
        for name in names:
            if version := Versions(self.spark, f"{self.root}/{name}").current():
                self.table(name, self.spark.read.parquet(version).schema).create()

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `name` with `df` and read it back."""
        return self.table(name, df.schema.toNullable()).replace(df)

    def superseded(self, *names: str) -> list[str]:
        """List version folders of the named tables that are past retention but not yet deleted."""
        table_versions = [Versions(self.spark, f"{self.root}/{name}") for name in names]
        return [
            folder
            for versions in table_versions
            for folder in versions.superseded(self.keep_versions)
        ]
