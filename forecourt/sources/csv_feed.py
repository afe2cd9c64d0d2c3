"""CSV feed I/O: UTF-8, one header per file, quotes escaped by doubling, LF or CRLF line endings.

Feeds written by this module have a fixed schema and bounded file sizes, so they use Spark's CSV
reader. Delivered files vary in columns and line endings and can be very large. Spark's reader would
apply one header to all of them and cannot split files with quoted newlines. They are instead read
as line blocks, which are split into records and materialized once. The few records that cross block
boundaries are then reassembled, and each record is parsed with `from_csv`.
"""

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import Lookup, join_lookup
from forecourt.schemas import FEED, FEED_FIELDS
from forecourt.session import default_setting
from forecourt.sources import filesystem
from forecourt.sources.scratch import materialize_with_metrics
from forecourt.sources.tables import Versions

RECORDS_PER_FILE = 1_000_000
# Prime, so files with a fixed number of lines per record still get splits on record boundaries.
LINES_PER_PIECE = 8191
# Spark adds 4 MB to each file's size when packing partitions. A few small files would then get
# their own task and output file, which every downstream scan has to reopen.
_FILE_OPEN_COST = "64k"

FILE_OPTIONS = {"header": "true", "encoding": "UTF-8", "lineSep": "\n"}
WRITING_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# `charToEscapeQuoteEscaping` would default to NUL, dropping that character from quoted fields.
PARSING_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# `from_csv` needs a fixed column count. Feed fields beyond it fall back to regex parsing.
_PARSED_COLUMNS = 12

# CSV grammar. A quote opens quoted text only at the start of a field; elsewhere it is a literal.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPENING_QUOTE = r'(?<![^,\n])"'
_FIELD = rf'(?:"({_QUOTED_TEXT})"?+)?+([^,]*+)(?:,|\z)'
_RECORD = rf'(?:[^"\n]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"?+|")*+'
_LINE = rf"(?!\z){_RECORD}\n?+"
_ENDS_IN_QUOTES = rf'\A(?:[^"]++|{_OPENING_QUOTE}{_QUOTED_TEXT}"|(?<=[^,\n])")*+"'
_STRAY_QUOTE = rf'\A(?:[^"]++|(?<![^,])"{_QUOTED_TEXT}"(?![^,]))*+"'


def write_feed(records: DataFrame, folder: str) -> str:
    """Replace the feed in `folder` and return the subfolder containing the new CSV files.

    Once the write completes, readers see only the new version. Previous versions written by this
    process are cleaned up, and those from other processes are hidden as `.version=N`.
    """
    versions = Versions(records.sparkSession, folder)
    path = versions.unused()
    writer = records.select(*FEED_FIELDS).write
    writer.options(
        **FILE_OPTIONS, **WRITING_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(path)
    versions.publish(path)
    for old_version in versions.expire(keep=0):
        filesystem.hide_path(records.sparkSession, old_version)
    return path


def unpack_files(files: DataFrame, folder: str) -> None:
    """Write each (`file_id`, `content`) row, byte for byte, to `<folder>/<file_id>.csv`.

    Spark's writers cannot set file names, so tasks write through Arrow. Writes are atomic and
    idempotent, which makes task retries safe.
    """
    uri = re.sub(r"^s3a:", "s3:", filesystem.make_folder(files.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(batch["file_id"], batch["content"]):
                temp_path = f"{root}/.{uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{file_id}.csv")
            yield batch.select(["file_id"])

    files.select("file_id", "content").mapInArrow(
        write_partition, "file_id long"
    ).count()


def read_written_feed(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read the latest `write_feed` output with a source `file` column, or return None if absent.

    Raises ValueError if the folder also contains delivered files, since the input is ambiguous.
    """
    path = Versions(spark, folder).current()
    if path is None:
        return None
    for name in filesystem.list_names(spark, folder, ""):
        if not name.startswith(("version=", "_", ".")):
            raise ValueError(
                f"{folder} holds both a written feed and delivered files: {name}"
            )
    reader = spark.read.schema(FEED).options(**FILE_OPTIONS, **PARSING_OPTIONS)
    records = reader.csv(path, multiLine=True, enforceSchema=False)
    return records.withColumn("file", F.col("_metadata.file_name")).fillna("")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read a feed folder as nine string columns. Fails if a file's header is missing any."""
    if (written_feed := read_written_feed(spark, folder)) is not None:
        return written_feed.drop("file")
    chunks = read_chunks(spark, folder)
    message = F.format_string(
        "%s lacks the columns %s", "file", F.array_join("lacking", ", ")
    )
    header_check = F.when(
        F.col("has_header") & (F.size("lacking") > 0), F.raise_error(message)
    )
    validated = chunks.withColumn("records", header_check.otherwise(F.col("records")))
    return parse_records(validated).drop("position")


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV folder as one row per chunk, keyed by `file` and `piece`; see `split_documents`.

    Each chunk contains at most `LINES_PER_PIECE` records, regardless of file size.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"The feed folder {folder} does not exist")
    with default_setting(spark, "spark.sql.files.openCostInBytes", _FILE_OPEN_COST):
        blocks, metrics = materialize_with_metrics(
            _read_line_blocks(spark, folder), open=F.count_if("open")
        )
    chunks = (
        _reassemble_records(blocks) if metrics["open"] else _blocks_to_chunks(blocks)
    )
    headers = chunks.filter("size > 0").groupBy("file")
    headers = headers.agg(
        F.min("piece").alias("start"), F.min_by("first", "piece").alias("header")
    )
    with_layout = join_lookup(chunks, _with_layout(headers), ["file"])
    return _without_header(with_layout, F.col("piece") == F.col("start")).drop("start")


def split_documents(documents: DataFrame) -> DataFrame:
    """Replace `content` (a whole CSV file) with its layout, raw `records` and their count, `size`.

    `lacking` lists the feed fields missing from the header; such files yield no records. `places`
    holds the column index of each feed field. `has_header` is false for a blank file.
    """
    chunks = _with_chunk_summary(
        documents.withColumn("lines", _split_lines(F.col("content")))
    )
    with_layout = _with_layout(
        chunks.drop("content").withColumn("header", F.col("first"))
    )
    return _without_header(with_layout, starts_with_header=F.lit(True))


def rebalance_chunks(chunks: DataFrame) -> DataFrame:
    """Split large chunks and rebalance them across partitions. Record order is not preserved."""
    starts = F.sequence(F.lit(1), F.size("records") + 1, F.lit(LINES_PER_PIECE))
    slices = F.transform(
        starts, lambda start: F.slice("records", start, LINES_PER_PIECE)
    )
    return (
        chunks.drop("size")
        .withColumn("records", F.explode_outer(slices))
        .hint("rebalance")
    )


def parse_records(chunks: DataFrame, *keep: str, keep_empty: bool = False) -> DataFrame:
    """Parse each record into a row of `keep` columns, `position` in the chunk and the nine fields.

    With `keep_empty`, an empty chunk produces one row of empty fields.
    """
    # With an inner explode, Spark would split each file a second time to filter out empty ones.
    exploded = F.posexplode_outer("records").alias("position", "record")
    records = chunks.select(*keep, "places", exploded)
    if not keep_empty:
        records = records.filter(F.col("record").isNotNull())
    fields = [
        F.coalesce(F.get("values", F.col("places")[i]), F.lit("")).alias(name)
        for i, name in enumerate(FEED_FIELDS)
    ]
    return _with_values(records).select(*keep, "position", *fields)


def _with_values(records: DataFrame) -> DataFrame:
    """Parse each `record` into a `values` array, at least up to the highest index in `places`."""
    record = F.col("record")
    # `from_csv` treats these as a byte order mark and a line ending, and corrupts stray quotes.
    has_special_chars = record.startswith("\ufeff") | record.contains("\uffff")
    has_special_chars |= record.contains('"') & record.rlike(_STRAY_QUOTE)
    use_regex = F.col("by_pattern")
    csv_schema = ", ".join(f"column_{i} string" for i in range(_PARSED_COLUMNS))
    return (
        records.withColumn(
            "by_pattern", has_special_chars | (F.array_max("places") >= _PARSED_COLUMNS)
        )
        .withColumn(
            "parsed",
            F.from_csv(F.when(~use_regex, record), csv_schema, PARSING_OPTIONS),
        )
        .withColumn(
            "values",
            F.when(use_regex, _split_fields(record)).otherwise(F.array("parsed.*")),
        )
    )


def _split_fields(record: Column) -> Column:
    """Split a record into any number of fields by regex. Several times slower than `from_csv`."""
    quoted, unquoted = (
        F.regexp_extract_all(record, F.lit(_FIELD), group) for group in (1, 2)
    )
    return F.zip_with(
        quoted,
        unquoted,
        lambda q, u: F.concat(F.replace(q, F.lit('""'), F.lit('"')), u),
    )


def _split_lines(text: Column) -> Column:
    """Split `text` after each unquoted newline, assuming it starts outside quotes."""
    return F.regexp_extract_all(text, F.lit(_LINE), 0)


def _lines_to_records() -> Column:
    """Strip line endings from `lines` and drop blank lines."""
    return F.expr(
        r"array_remove(transform(lines, line -> trim(TRAILING '\r\n' FROM line)), '')"
    )


def _with_chunk_summary(chunks: DataFrame) -> DataFrame:
    """Add the record count (`size`) and first record (`first`) of `lines`."""
    summary = {"size": F.size("records"), "first": F.get("records", 0)}
    return (
        chunks.withColumn("records", _lines_to_records())
        .withColumns(summary)
        .drop("records")
    )


def _with_layout(files: DataFrame) -> DataFrame:
    """Parse each `header` line into `has_header`, `places` and `lacking`."""
    required = F.lit(list(FEED_FIELDS))
    layout = {
        "has_header": F.col("header").isNotNull(),
        "places": F.transform(
            required, lambda name: F.array_position("names", name).cast("int") - 1
        ),
        "lacking": F.array_except(required, "names"),
    }
    with_names = files.withColumn(
        "names", _split_fields(F.coalesce("header", F.lit("")))
    )
    return with_names.withColumns(layout).drop("header", "names")


def _without_header(chunks: DataFrame, starts_with_header: Column) -> DataFrame:
    """Convert `lines` to `records`, skipping the header, and update `size` to match."""
    header_rows = starts_with_header.cast("int")
    size = F.when(F.size("lacking") == 0, F.col("size") - header_rows).otherwise(0)
    records = F.slice(_lines_to_records(), header_rows + 1, size)
    return chunks.withColumns({"size": size, "records": records}).drop("lines", "first")


def _read_line_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Read line blocks keyed by `file` and `run`, splitting each as if it started outside quotes.

    Under that assumption, `open` flags blocks that end inside quotes. Assuming a block starts inside
    quotes instead, `stays_open` flags the same, and `unbroken` means no record ends in the block.
    """
    lines_per_block = LINES_PER_PIECE

    def find_block_starts(batch: pa.RecordBatch) -> np.ndarray:
        """Return block offsets, counting lines per file split so short files stay in one block."""
        keys = np.array([batch["file"].dictionary_encode().indices, batch["block"]])
        split_bounds = np.flatnonzero(np.diff(keys, prepend=-1, append=-1).any(axis=0))
        return np.concatenate(
            [
                np.arange(start, end, lines_per_block)
                for start, end in pairwise(split_bounds)
            ]
        )

    def concat_lines(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        lines = pa.ListArray.from_arrays(offsets, batch["text"])
        return batch.take(offsets[:-1]).set_column(
            3, "text", pc.binary_join(lines, b"")
        )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Concatenate adjacent lines within each partition to avoid a groupBy shuffle."""
        pending_block = None  # The last block may continue in the next batch.
        for batch in batches:
            if pending_block:
                (batch,) = (
                    pa.Table.from_batches([pending_block, batch])
                    .combine_chunks()
                    .to_batches()
                )
            starts = find_block_starts(batch)
            yield concat_lines(batch, starts)
            pending_block = batch.slice(starts[-1])
        if pending_block:
            yield concat_lines(pending_block, np.array([0, len(pending_block)]))

    lines = spark.read.text(folder, lineSep="\n").selectExpr(
        "_metadata.file_name AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        r"binary(concat(value, '\n')) AS text",
    )
    text = F.col("text").cast("string")
    blocks = lines.mapInArrow(build_blocks, lines.schema).select(
        "file",
        F.struct("block", "line").alias("run"),
        _split_lines(text).alias("lines"),
        F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES).alias("stays_open"),
        F.concat(F.lit('"'), text).rlike(rf"\A{_RECORD}\z").alias("unbroken"),
    )
    return _with_chunk_summary(
        blocks.withColumn("open", F.element_at("lines", -1).rlike(_ENDS_IN_QUOTES))
    )


def _blocks_to_chunks(blocks: DataFrame, part: int = 0) -> DataFrame:
    chunk_id = F.struct("run", F.lit(part).alias("part")).alias("piece")
    return blocks.select("file", chunk_id, "lines", "size", "first")


def _find_split_record_blocks(blocks: DataFrame) -> DataFrame:
    """Find blocks that start or end inside quotes, with the `origin` block of any continued record.

    A block preserves the quote state, toggles it, or resets it regardless of its initial state. Its
    final state is therefore determined by the last reset and the number of toggles since.
    """
    file_window = Window.partitionBy("file").orderBy("run")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flips_before = F.col("flips") - F.col("open").cast("int")
    flips_at_reset = F.max(
        F.when(F.col("open") == F.col("stays_open"), flips_before)
    ).over(file_window)
    record_start_block = F.expr("IF(starts_inside AND unbroken, NULL, run)")
    return (
        blocks.select("file", "run", "open", "stays_open", "unbroken")
        .withColumn("flips", F.count_if("open").over(file_window))
        .withColumn(
            "ends_inside", (F.col("flips") - F.zeroifnull(flips_at_reset)) % 2 == 1
        )
        .withColumn(
            "starts_inside", F.lag("ends_inside", default=False).over(file_window)
        )
        .withColumn("origin", F.max(record_start_block).over(preceding_window))
        .filter("starts_inside OR ends_inside")
        .select("file", "run", "starts_inside", "ends_inside", "origin")
    )


def _reassemble_records(blocks: DataFrame) -> DataFrame:
    """Convert line blocks to chunks of complete records.

    A record that spans blocks becomes its own chunk, ordered after the block where it starts.
    """
    quote_states = Lookup(_find_split_record_blocks(blocks), ["file", "run"])
    starts_inside = F.col("starts_inside")
    ends_inside = F.col("ends_inside")
    line_count = F.size("lines")
    # Prepend a quote so parsing starts inside a quoted field.
    resplit_lines = _split_lines(F.concat(F.lit('"'), F.array_join("lines", "")))
    resplit = quote_states.attach(blocks).withColumn(
        "lines", F.when(starts_inside, resplit_lines).otherwise(F.col("lines"))
    )

    complete_count = F.greatest(
        line_count - starts_inside.cast("int") - ends_inside.cast("int"), F.lit(0)
    )
    trimmed = resplit.withColumn(
        "lines", F.slice("lines", starts_inside.cast("int") + 1, complete_count)
    )
    head_fragments = resplit.filter(starts_inside).selectExpr(
        "file", "origin", "run", "substr(lines[0], 2) AS text"
    )
    tail_fragments = resplit.filter(ends_inside & (~starts_inside | (line_count > 1)))
    tail_fragments = tail_fragments.selectExpr(
        "file", "run AS origin", "run", "element_at(lines, -1) AS text"
    )
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("run", "text")))["text"], ""
    )
    reassembled = (
        head_fragments.union(tail_fragments)
        .groupBy("file", "origin")
        .agg(F.array(record_text).alias("lines"))
    )
    return (
        _blocks_to_chunks(quote_states.attach(blocks, "left_anti"))
        .union(_blocks_to_chunks(_with_chunk_summary(trimmed)))
        .union(
            _blocks_to_chunks(
                _with_chunk_summary(reassembled.withColumnRenamed("origin", "run")),
                part=1,
            )
        )
    )
