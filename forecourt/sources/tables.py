"""Parquet tables that stay consistent when a job fails or is retried.

Spark's overwrite mode deletes before it writes, so a failed write loses the data. Instead, a write
goes to a new `version=N` folder and becomes visible only once a marker file publishes it.
Superseded versions are then deleted, except for `keep` retained for in-flight readers and rollback.
A process deletes only versions that it wrote; `Versions.superseded` lists the rest for their owner
to clean up.
"""

from collections.abc import Callable, Iterable, Iterator
from datetime import date
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from forecourt.operators.ordering import first_per_group
from forecourt.sources import filesystem
from forecourt.sources.scratch import NO_SUCCESS_FILE, materialize

_VERSION = "version="
_PUBLISHED = "_PUBLISHED"
_COMPACTED = "_COMPACTED"
_FOLDS_FROM = "_FOLDS_FROM_"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Projection = Callable[[DataFrame], DataFrame]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).limit(0)


class Versions:
    """Manage the numbered version folders of a table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def unused(self) -> str:
        """Reserve and return the next version path, skipping folders left by failed writes."""
        names = filesystem.list_names(self.spark, self.folder, _VERSION)
        last_version = int(names[-1].removeprefix(_VERSION)) if names else 0
        return filesystem.reserve_path(
            self.spark, f"{self.folder}/{_VERSION}{last_version + 1:08d}"
        )

    def publish(self, path: str) -> None:
        """Make a fully written version visible to readers."""
        filesystem.touch(self.spark, f"{path}/{_PUBLISHED}")

    def published(self) -> Iterator[str]:
        """Yield the paths of published versions, newest first."""
        for name in reversed(filesystem.list_names(self.spark, self.folder, _VERSION)):
            if filesystem.exists(self.spark, f"{self.folder}/{name}/{_PUBLISHED}"):
                yield f"{self.folder}/{name}"

    def current(self) -> str | None:
        """Return the path of the latest published version, if any."""
        return next(self.published(), None)

    def superseded(self, keep: int) -> list[str]:
        """List versions older than the latest `keep + 1` published, including failed writes."""
        retained = list(islice(self.published(), keep + 1))
        names = (
            filesystem.list_names(self.spark, self.folder, _VERSION)
            if retained[keep:]
            else []
        )
        return [
            path for name in names if (path := f"{self.folder}/{name}") < retained[-1]
        ]

    def expire(self, keep: int) -> list[str]:
        """Delete the superseded versions that this process wrote, and return the remaining ones."""
        return [
            path
            for path in self.superseded(keep)
            if not filesystem.remove_reserved_path(self.spark, path)
        ]


class _ParquetTable:
    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.versions = Versions(spark, folder)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.schema.names).to(self.schema)

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*paths).selectExpr(*self.schema.names)


class Table(_ParquetTable):
    """A table that is fully replaced on each write and retains `keep` previous versions."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keep: int = 1
    ):
        super().__init__(spark, folder, schema)
        if keep < 0:
            raise ValueError("The number of versions to keep cannot be negative")
        self.keep = keep

    def read(self, version: str | None = None) -> DataFrame:
        """Read the given or current version. A table that was never written reads as empty."""
        version = version or self.versions.current()
        return self._scan([version] if version else [])

    def draft(self, rows: DataFrame) -> str:
        """Write an unpublished version and return its path."""
        version = self.versions.unused()
        self._conformed(rows).write.options(**NO_SUCCESS_FILE).parquet(version)
        return version

    def publish(self, version: str) -> None:
        """Switch readers to a draft version, and only then expire superseded versions."""
        self._switch_to(version)
        self.versions.expire(self.keep)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and read it back. `rows` may be derived from the table itself."""
        version = self.draft(rows)
        self.publish(version)
        return self.read(version)

    def _switch_to(self, version: str) -> None:
        self.versions.publish(version)


def collect_distinct_dates(rows: DataFrame, column: Column | str) -> list[date | None]:
    """Collect a column's distinct dates to the driver. Their low cardinality makes this safe."""
    return [day for (day,) in rows.select(column).distinct().collect()]


def _partition_folder(column: str, day: date | None) -> str:
    return f"{column}={day or _NULL_PARTITION}"


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _write_partitioned_by_day(
    rows: DataFrame, column: str, path: str, finish: Projection = _identity
) -> None:
    # Rebalancing avoids small files while still splitting a day that is too large for one task.
    # Sort here because the writer would otherwise sort the wider rows that `finish` produces.
    sorted_df = rows.hint("rebalance", column).sortWithinPartitions(column)
    finish(sorted_df).write.mode("append").partitionBy(column).parquet(path)


class DailyTable(_ParquetTable):
    """A date-partitioned table in which a write overwrites only the partitions it contains."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, day: str):
        super().__init__(spark, folder, schema)
        self.day = day

    def read(self) -> DataFrame:
        """Read the latest version of each partition."""
        return self._scan([paths[0] for paths in self._copies().values()])

    def replace_days(
        self, rows: DataFrame, days: Iterable[date] = (), keep: int = 1
    ) -> None:
        """Overwrite the partitions present in `rows`, retaining `keep` previous versions of each.

        Any date in `days` that has no rows is overwritten with an empty partition.
        """
        version = self.versions.unused()
        _write_partitioned_by_day(self._conformed(rows), self.day, version)
        for day in days:
            filesystem.make_folder(
                self.spark, f"{version}/{_partition_folder(self.day, day)}"
            )
        self.versions.publish(version)
        for latest_path, *older_paths in self._copies().values():
            for folder in older_paths[keep:] if latest_path.startswith(version) else ():
                self._free_day(folder)

    def _copies(self) -> dict[str, list[str]]:
        """Map each partition name to its published paths, newest first."""
        paths_by_partition: dict[str, list[str]] = {}
        for version in self.versions.published():
            for name in filesystem.list_names(self.spark, version, f"{self.day}="):
                paths_by_partition.setdefault(name, []).append(f"{version}/{name}")
        return paths_by_partition

    def _free_day(self, folder: str) -> None:
        version = folder.rpartition("/")[0]
        filesystem.remove_reserved_path(self.spark, folder)
        if not filesystem.list_names(self.spark, version, f"{self.day}="):
            filesystem.remove_reserved_path(self.spark, version)


class AppendTable(_ParquetTable):
    """An append-only table that deduplicates by key, so that loads are idempotent.

    Rows with the same key must be exact duplicates. If `day` is set, the table is partitioned by
    that date column and a load is deduplicated only against the partitions that it touches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        day: str | None = None,
    ):
        super().__init__(spark, folder, schema)
        self.key = key
        self.day = day

    def read(self) -> DataFrame:
        """Read all rows. A table that was never written reads as empty."""
        return self._scan(
            [self.folder] if filesystem.exists(self.spark, self.folder) else []
        )

    def append_new(self, rows: DataFrame) -> None:
        """Append the rows whose key is not in the table yet."""
        self.append(self.unseen(self._conformed(rows)))

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Deduplicate `rows` by key and return those whose key is not in the table yet."""
        deduped_df = first_per_group(rows, [self.key], [self.key])
        if not filesystem.exists(self.spark, self.folder):
            return deduped_df
        existing_df = self.read_beside(rows).select(
            self.key, F.lit(True).alias("_known")
        )
        # An anti join would be pushed below the deduplication and see every duplicate of a hot key.
        return (
            deduped_df.join(existing_df, self.key, "left")
            .filter("_known IS NULL")
            .drop("_known")
        )

    def append(self, new_rows: DataFrame, finish: Projection = _identity) -> None:
        """Append rows derived from the result of `unseen`, without deduplicating them again.

        `finish` runs after the last shuffle and may compute any column except the partition column.
        """
        if self.day:
            _write_partitioned_by_day(
                new_rows,
                self.day,
                self.folder,
                lambda rows: self._conformed(finish(rows)),
            )
        else:
            self._conformed(finish(new_rows)).write.mode("append").parquet(self.folder)

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the partitions for the dates in `rows`, or the whole table if unpartitioned."""
        if not self.day:
            return self.read()
        batch_partitions = {
            _partition_folder(self.day, day)
            for day in collect_distinct_dates(rows, self.day)
        }
        table_partitions = filesystem.list_names(
            self.spark, self.folder, f"{self.day}="
        )
        return self._scan(
            [
                f"{self.folder}/{name}"
                for name in table_partitions
                if name in batch_partitions
            ]
        )


class RecordLog(AppendTable):
    """A deduplicated log of the few feed records a job selects from each batch, such as alerts.

    It is partitioned by the week of `dated_by`, so deduplication never scans the full history.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, dated_by: str
    ):
        partitioned_schema = StructType([*schema, StructField("week", DateType())])
        super().__init__(spark, folder, partitioned_schema, "record_id", "week")
        self.dated_by = dated_by

    def read(self) -> DataFrame:
        return super().read().drop("week")

    def append_new(self, rows: DataFrame) -> None:
        with_week_df = self._conformed(
            rows.withColumn("week", F.trunc(self.dated_by, "week"))
        )
        super().append_new(materialize(with_week_df))


class MergeTable(_ParquetTable):
    """A merge-on-read table keyed by its first column, where upsert cost scales with batch size.

    `combine` reduces rows to one per key and must be insensitive to row order and duplicates. A
    merge writes only its own combined rows, and reads combine them with earlier versions. At
    `compact_after` live versions, the next merge compacts the newest ones. An older version is
    included only once these reach half its size, so a row is rewritten a logarithmic number of
    times. Compacted versions are hash-partitioned by key into `buckets`, so that `look_up` can
    prune most of their data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
        buckets: int = 1,
    ):
        super().__init__(spark, folder, schema)
        self.combine = combine
        self.compact_after = compact_after
        self.key = schema.names[0]
        self.buckets = buckets
        # Folder names include the bucket count, so a table can be reopened with a different count.
        self.bucket = f"bucket_of_{buckets}"

    def read(self) -> DataFrame:
        """Read the live versions, merged into one row per key."""
        live_versions = self._live_versions()
        return (
            self._conformed(self.combine(self._scan(live_versions)))
            if live_versions[1:]
            else self._scan(live_versions)
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Return the stored row for each key in `rows`, pruning buckets that cannot match."""
        keys_df = rows.select(self.key).distinct()
        paths, target_buckets = [], None
        for version in self._live_versions():
            if stored_buckets := filesystem.list_names(
                self.spark, version, f"{self.bucket}="
            ):
                if target_buckets is None:
                    target_buckets = self._bucket_folders(rows)
                paths += [
                    f"{version}/{name}"
                    for name in stored_buckets
                    if name in target_buckets
                ]
            else:
                paths.append(version)
        return self._conformed(
            self.combine(self._scan(paths).join(keys_df, self.key, "left_semi"))
        )

    def merge(self, rows: DataFrame) -> None:
        """Upsert `rows` into the table, compacting if needed. This is idempotent."""
        live_versions = self._live_versions()
        to_compact = (
            self._worth_folding(live_versions)
            if len(live_versions) >= self.compact_after
            else []
        )
        rows = self._conformed(
            self.combine(self._conformed(rows).unionByName(self._scan(to_compact)))
        )
        version = self.versions.unused()
        if not to_compact:
            rows.write.parquet(version)
            self.versions.publish(version)
            return
        bucketed_df = rows.withColumn(self.bucket, self._bucket()).hint(
            "rebalance", self.bucket
        )
        bucketed_df.write.partitionBy(self.bucket).parquet(version)
        compacted_from = to_compact[-1].rpartition(_VERSION)[2]
        marker = (
            _COMPACTED if to_compact == live_versions else _FOLDS_FROM + compacted_from
        )
        filesystem.touch(self.spark, f"{version}/{marker}")
        self.versions.publish(version)
        # Retain the versions just compacted for in-flight readers until the next compaction.
        for stale_version in set(self.versions.published()) - {version, *live_versions}:
            filesystem.remove_reserved_path(self.spark, stale_version)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets))

    def _bucket_folders(self, rows: DataFrame) -> set[str]:
        return {
            f"{self.bucket}={n}"
            for (n,) in rows.select(self._bucket()).distinct().collect()
        }

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _worth_folding(self, live_versions: list[str]) -> list[str]:
        sizes = [
            filesystem.get_size_bytes(self.spark, version) for version in live_versions
        ]
        count = (len(live_versions) + 1) // 2
        while count < len(live_versions) and sizes[count] <= 2 * sum(sizes[:count]):
            count += 1
        return live_versions[:count]

    def _live_versions(self) -> list[str]:
        """Return the published versions not yet compacted into a newer one, newest first."""
        live_versions, compacted_from = [], None
        for version in self.versions.published():
            if compacted_from and version.rpartition(_VERSION)[2] >= compacted_from:
                continue
            live_versions.append(version)
            if filesystem.exists(self.spark, f"{version}/{_COMPACTED}"):
                break
            for marker in filesystem.list_names(self.spark, version, _FOLDS_FROM):
                compacted_from = marker.removeprefix(_FOLDS_FROM)
        return live_versions
