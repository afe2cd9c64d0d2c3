"""Write web pages to WARC archives, and read archives that may be corrupt.

Tasks stream files through Arrow's file systems, so directories can be on HDFS, S3, GCS or a
shared mount.
"""

import gzip
import io
import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.llm.corpus import (
    shuffle_hash_join,
    num_shuffle_partitions,
    store,
    sanitize_text,
)
from forecourt.llm.warc_records import (
    Gap,
    Record,
    format_record,
    labelled_sha1,
    recover_records,
)
from forecourt.operators.joins import join_lookup
from forecourt.session import ship_library
from forecourt.sources import filesystem
from forecourt.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_ENTRY_SCHEMA = (
    "file string, start long, end long, problem string, record_type string, "
    "headers map<string, string>, payload binary, payload_digest string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 * 1024 * 1024


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compress: bool = True,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row; return a (`file`, `records`) manifest.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls first, ties broken by
    URL) becomes a response record and the others become revisit records that refer to it. Rows
    identical in all three columns produce identical records. A null URL is written as about:blank,
    and spaces and control characters in URLs are percent-encoded.

    `output_dir` must be new. Each task writes a temporary file and renames it after its partition,
    so a retried or failed task never leaves a partial or duplicate archive.
    """
    spark = pages.sparkSession
    ship_library(spark)
    output_uri = filesystem.make_folder(
        spark, filesystem.reserve_path(spark, output_dir)
    ).rstrip("/")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = sanitize_text("html").cast("binary")
    rows = pages.select(
        F.struct("page_id", sanitize_text("url").alias("url")).alias("page"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    originals = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(**row, date=date)
            for batch in batches
            for row in batch.to_pylist()
        )
        if (first := next(records, None)) is not None:
            filename = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
            num_records = _write_archive(output_uri, filename, chain([first], records))
            yield pa.record_batch(
                {"file": [f"{output_uri}/{filename}"], "records": [num_records]}
            )

    with_originals = join_lookup(rows, originals, ["content"], "left").select(
        "page", "payload", "original"
    )
    manifest = store(
        with_originals.mapInArrow(write_partition, "file string, records long")
    )
    filesystem.touch(spark, f"{output_dir}/_SUCCESS")
    return manifest


def read_warc(
    spark: SparkSession,
    path: str,
    max_record_bytes: int = 1 << 29,
    split_bytes: int = 1 << 31,
) -> DataFrame:
    """Read the archives under `path`, returning intact records and quarantined byte ranges (gaps).

    Every row has `file`, `start` and `end`, and together the rows cover each file. Records also
    have `record_type`, `headers` keyed by lowercase name, `payload`, and a `payload_digest`
    computed from the bytes read. Gaps have only `problem`, the error that started the gap. Files
    may be uncompressed or gzipped per record; a record or gzip member larger than
    `max_record_bytes` also becomes a gap. Empty files produce no rows.

    Files larger than `split_bytes` are split across tasks, which requires an extra pass to find
    record boundaries. The default avoids that pass for typical 1 GB archives.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be positive")
    ship_library(spark)
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            for entry in _read_entries(**split, limit=max_record_bytes):
                rows.append({"file": split["file"], **_entry_to_row(entry)})
                buffered_bytes += 1024 + len(rows[-1].get("payload", b""))
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    # Spark lists the files and partitions them by size; their content is not loaded here.
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    files = listing.selectExpr(
        "_metadata.file_path AS file", "0L AS start", "length AS stop"
    )
    is_large = F.col("stop") > split_bytes
    splits = _split_at_record_boundaries(
        files.where(is_large), split_bytes, max_record_bytes
    )
    return (
        files.where(~is_large)
        .unionByName(splits)
        .mapInArrow(read_partition, _ENTRY_SCHEMA)
    )


def quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return `file`, `start`, `end` and `problem` for each range `read_warc` could not recover."""
    return entries.where("problem IS NOT NULL").select(
        "file", "start", "end", "problem"
    )


def index_pages(entries: DataFrame) -> DataFrame:
    """Index each response and revisit from `read_warc`, with its full payload's size and digest.

    Returns `page_id`, `url`, `record_type`, `payload_bytes`, `payload_digest`, `refers_to` (the
    original page of a revisit), `file` and `start`. A revisit whose response is missing has only
    the digest declared in its header. The count and total size of any gaps are logged as a warning.
    """
    headers = F.col("headers")
    records, gap_metrics = materialize_with_metrics(
        entries.select(
            headers["page-id"].try_cast("long").alias("page_id"),
            headers["warc-target-uri"].alias("url"),
            "record_type",
            F.octet_length("payload").cast("long").alias("payload_bytes"),
            "payload_digest",
            F.lit(None).cast("long").alias("refers_to"),
            "file",
            "start",
            headers["warc-record-id"].alias("record_id"),
            headers["warc-refers-to"].alias("response_id"),
            headers["warc-payload-digest"].alias("claimed_digest"),
            F.when(F.col("problem").isNotNull(), F.col("end") - F.col("start")).alias(
                "gap"
            ),
        ),
        gaps=F.count("gap"),
        bytes=F.sum("gap"),
    )
    if gap_metrics["gaps"]:
        log.warning("Quarantined %(bytes)d damaged bytes in %(gaps)d gaps", gap_metrics)
    responses = records.where("record_type = 'response'")
    revisits = (
        records.where("record_type = 'revisit'")
        .withColumn("payload_digest", F.col("claimed_digest"))
        .drop("refers_to", "payload_bytes")
    )
    referenced_ids = revisits.selectExpr("response_id AS record_id").distinct()
    originals = (
        shuffle_hash_join(responses, referenced_ids, "record_id", "semi")
        .groupBy(F.col("record_id").alias("response_id"))
        .agg(
            F.min("page_id").alias("refers_to"),
            F.min("payload_bytes").alias("payload_bytes"),
        )
    )
    resolved = join_lookup(revisits, originals, ["response_id"], "left")
    return responses.unionByName(resolved).drop(
        "record_id", "response_id", "claimed_digest", "gap"
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _read_entries(
    file: str, start: int, stop: int, limit: int
) -> Iterator[Record | Gap]:
    fs, path = _resolve_filesystem(file)
    with io.BufferedReader(fs.open_input_file(path), _BATCH_BYTES) as stream:
        yield from recover_records(stream, limit, start, stop)


def _split_at_record_boundaries(
    files: DataFrame, split_bytes: int, limit: int
) -> DataFrame:
    """Split each `file` into contiguous (`start`, `stop`) ranges that keep records and gaps intact.

    Each split is scanned independently to find where its last record ends. A split inside a record
    may mistake an archive nested in the payload for top-level records. An earlier split then has a
    larger end offset, so the running maximum is used as the boundary.
    """

    def find_split_end(file: str, start: int, stop: int) -> int:
        if start + split_bytes >= stop:
            return stop
        entries = _read_entries(file, start, start + split_bytes, limit)
        return max(
            (entry.end for entry in entries if isinstance(entry, Record)), default=0
        )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [find_split_end(**split) for split in batch.to_pylist()]
            yield batch.set_column(2, "stop", pa.array(ends, pa.int64()))

    num_partitions = num_shuffle_partitions(files.sparkSession)
    file_window = Window.partitionBy("file").orderBy("start")
    starts = F.sequence("start", F.col("stop") - 1, F.lit(split_bytes))
    return (
        files.withColumn("start", F.explode(starts))
        .repartition(num_partitions, "file", "start")
        .mapInArrow(scan_splits, "file string, start long, stop long")
        .withColumn("stop", F.max("stop").over(file_window))
        .withColumn("start", F.lag("stop", default=0).over(file_window))
        .where("start < stop")
        .repartition(num_partitions, "file", "start")
    )


def _write_archive(output_dir: str, filename: str, records: Iterable[bytes]) -> int:
    fs, dir_path = _resolve_filesystem(output_dir)
    temp_path = f"{dir_path}/_{uuid.uuid4().hex}.open"
    num_records = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for record in records:
            file.write(
                gzip.compress(record, 6, mtime=0)
                if filename.endswith(".gz")
                else record
            )
            num_records += 1
    fs.move(temp_path, f"{dir_path}/{filename}")
    return num_records


def _format_page_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> bytes:
    digest = labelled_sha1(payload)

    def format_target_uri(page_info: dict) -> str:
        return (
            re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page_info["url"])
            or "about:blank"
        )

    def make_record_id(page_info: dict) -> str:
        name = f"{format_target_uri(page_info)} {page_info['page_id']} {date} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": format_target_uri(page),
        "WARC-Payload-Digest": digest,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original in (None, page):
        return format_record(headers, http_header + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": format_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_header)


def _entry_to_row(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return entry._asdict()
    payload = entry.payload
    return {
        "start": entry.start,
        "end": entry.end,
        "record_type": entry.headers["warc-type"],
        "headers": entry.headers,
        "payload": payload,
        "payload_digest": labelled_sha1(payload),
    }
