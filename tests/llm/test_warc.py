import base64
import gzip
import hashlib
import io
import random
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.llm import plans, warc
from forecourt.llm.warc_records import Gap, Record, format_record, recover_records
from tests.llm.corpora import CONFLICTING_COLUMNS, sort_rows

PAGES_SCHEMA = "page_id long, url string, html string"

# All archive corruption in this file is synthetic.


def make_warc_record(record_id: int) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:x:{record_id}>",
        "WARC-Date": "2024",
    }
    return format_record(
        headers, f"block {record_id} ".encode() * (1 + record_id * 150)
    )


def read(content: bytes, max_record_bytes: int = 1 << 20):
    """Return recovered record IDs and gaps, asserting that records and gaps cover the whole file."""
    entries = list(recover_records(io.BytesIO(content), max_record_bytes))
    byte_ranges = list(dict.fromkeys(entry[:2] for entry in entries))
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(content),
    ]
    record_ids = [
        int(entry.block.split()[1]) for entry in entries if isinstance(entry, Record)
    ]
    return record_ids, [entry for entry in entries if isinstance(entry, Gap)]


def sha1(html) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (b"noise WARC/1.0 noise", "no version line"),
        (
            make_warc_record(1).replace(b"block 1", b"blocc 1", 1),
            "block digest mismatch",
        ),
        (
            make_warc_record(1).replace(b"Length: 1208", b"Length: 1300"),
            "no record end after the block",
        ),
        (make_warc_record(1).replace(b"Length: ", b"Length: 999"), "truncated block"),
        (make_warc_record(1).replace(b"Length: ", b"Length: -"), "malformed length"),
        (make_warc_record(1).replace(b"WARC-Date", b"Date"), "missing mandatory field"),
        (make_warc_record(1).replace(b"WARC-Date:", b"WARC Date"), "malformed header"),
        (make_warc_record(1)[:28], "header runs into another record"),
        (gzip.compress(make_warc_record(1))[:-8] + bytes(8), "corrupt gzip member"),
        (gzip.compress(bytes(2 << 20)), "oversized record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_quarantines_only_corrupt_bytes(damaged, problem):
    prefix = gzip.compress(make_warc_record(0))
    suffix = make_warc_record(2) + gzip.compress(
        make_warc_record(3) + make_warc_record(4)
    )
    expected_gap = Gap(len(prefix), len(prefix + damaged), problem)
    assert read(prefix + damaged + suffix) == ([0, 2, 3, 4], [expected_gap])


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_recovers_intact_records_after_random_corruption(pack):
    rng = random.Random(6)
    records = [pack(make_warc_record(record_id)) for record_id in range(8)]
    archive = b"".join(records)
    end_offsets = list(accumulate(map(len, records)))
    for _ in range(300):
        start = rng.randrange(len(archive))
        stop = start + rng.choice([0, 1, 300, 9000])
        noise = rng.randbytes(rng.choice([0, 1, 9000]))
        recovered_ids, _ = read(archive[:start] + noise + archive[stop:])
        intact_ids = {
            n
            for n, end in enumerate(end_offsets)
            if end <= start or end - len(records[n]) >= stop
        }
        assert intact_ids <= set(recovered_ids) and recovered_ids == sorted(
            set(recovered_ids)
        )


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip(spark, tmp_path, compress, either_join):
    nested_record = make_warc_record(1).decode()
    large_html = "é\x00\r\n\r\n" * 400_000
    pages = [
        (3, "https://a.example/x y\r\nWARC-Type: z", "same"),
        (2, None, "same"),
        (4, "https://b.example/ü", None),
        (5, "https://c.example/", ""),
        (6, "https://d.example/", nested_record),
        (6, "https://d.example/", nested_record),
        (None, "https://e.example/", large_html),
    ]
    pages_df = spark.createDataFrame(pages, PAGES_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit(0))
    )
    output_dir = f"{tmp_path}/new archives"
    files_df = warc.write_warc(
        pages_df, output_dir, min_revisit_bytes=1, compress=compress
    )
    assert sum(row.records for row in files_df.collect()) == len(pages)
    entries_df = warc.read_warc(spark, output_dir)
    columns = ["page_id", "payload_bytes", "payload_digest", "refers_to"]
    index_df = warc.index_pages(entries_df).select(columns)
    assert sort_rows(index_df.collect()) == sort_rows(
        (
            page_id,
            len((html or "").encode()),
            f"sha1:{sha1(html)}",
            2 if page_id == 3 else None,
        )
        for page_id, _, html in pages
    )
    payloads = [row.payload.decode() for row in entries_df.collect()]
    assert sorted(payloads) == sorted(
        ["", "", "", "same", nested_record, nested_record, large_html]
    )
    with pytest.raises(FileExistsError):
        warc.write_warc(pages_df, output_dir)


def test_logs_gap_and_indexes_revisit_when_response_is_corrupt(spark, tmp_path, caplog):
    pages_df = spark.createDataFrame(
        [(1, "u", "lost"), (2, "v", "lost"), (3, "w", "kept")], PAGES_SCHEMA
    )
    warc.write_warc(pages_df, f"{tmp_path}/out", compress=False)
    for file in tmp_path.glob("out/*.warc"):
        file.write_bytes(file.read_bytes().replace(b"lost", b"l0st"))
    entries_df = warc.read_warc(spark, f"{tmp_path}/out")
    assert [gap.problem for gap in warc.quarantined_gaps(entries_df).collect()] == [
        "block digest mismatch"
    ]
    index_df = warc.index_pages(entries_df).select(
        "page_id", "record_type", "payload_bytes"
    )
    assert sort_rows(index_df.collect()) == [(2, "revisit", None), (3, "response", 4)]
    assert "damaged bytes in 1 gaps" in caplog.text


@pytest.mark.parametrize("split_bytes", [97, 5000])
def test_large_file_split_across_partitions_matches_sequential_read(
    spark, tmp_path, split_bytes
):
    inner_records = b"".join(
        pack(make_warc_record(n)) for n in range(4) for pack in (bytes, gzip.compress)
    )
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x:outer>",
        "WARC-Date": "2024",
    }
    outer_record = format_record(headers, inner_records)
    rng = random.Random(3)
    chunks = [
        inner_records,
        outer_record,
        gzip.compress(outer_record, 0),
        make_warc_record(5)[:700],
        rng.randbytes(6000),
    ]
    content = b"".join([*chunks, *rng.choices(chunks, k=15), make_warc_record(2)[:-9]])
    (tmp_path / "large file.warc").write_bytes(content)
    (tmp_path / "empty.warc").write_bytes(b"")

    entries_df = warc.read_warc(spark, str(tmp_path), split_bytes=split_bytes)
    rows = entries_df.withColumn("task", F.spark_partition_id()).collect()
    assert sort_rows(
        (row.start, row.end, row.problem or row.payload) for row in rows
    ) == sort_rows(
        entry if isinstance(entry, Gap) else (entry.start, entry.end, entry.payload)
        for entry in recover_records(io.BytesIO(content), 1 << 20)
    )
    assert len({row.task for row in rows}) > 4


def test_empty_input(spark, tmp_path):
    warc.write_warc(spark.createDataFrame([], PAGES_SCHEMA), f"{tmp_path}/out")
    assert warc.index_pages(warc.read_warc(spark, f"{tmp_path}/out")).collect() == []


def test_sample_pages(spark, sample_dir):
    first_id_by_html, expected = {}, []
    for page in (
        pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        page_id = page["page_id"]
        html = page["html"] or ""
        original_id = first_id_by_html.setdefault(html, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(html.encode()), sha1(html), *type_and_reference))
    assert sort_rows(plans.archived_pages(spark, sample_dir).collect()) == sort_rows(
        expected
    )
