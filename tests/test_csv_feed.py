"""Test CSV feed I/O against Python's csv module. The malformed inputs are synthetic."""

import csv
import io
import json
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from forecourt import schemas
from forecourt.etl.staging import stage_files, stage_folder
from forecourt.plans.checks import feed_file_audit
from forecourt.plans.sql import load_plan_sql
from forecourt.schemas import FEED_FIELDS
from forecourt.session import default_setting
from forecourt.sources import csv_feed, filesystem
from forecourt.sources.csv_feed import read_feed, read_chunks, unpack_files, write_feed
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_rows
from tests.rows import create_df

HEADER = ",".join(FEED_FIELDS)
FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "\t",
    "\0",
    "#",
    "я",
    "\N{AUTOMOBILE}",
]
FRAGMENTS += ["\ufeff", "\uffff"]


def generate_fuzzed_records(count: int) -> list[tuple[str, ...]]:
    rng = random.Random(3)
    return [
        tuple("".join(rng.choices(FRAGMENTS, k=rng.randrange(4))) for _ in FEED_FIELDS)
        for _ in range(count)
    ]


def read_with_python(content: str) -> list[dict]:
    # Blank lines are ignored, but DictReader would treat a leading one as the header.
    reader = csv.DictReader(io.StringIO(content.lstrip("\n"), newline=""), restval="")
    if not set(FEED_FIELDS) <= set(reader.fieldnames or ()):
        return []
    return [{name: row[name] for name in FEED_FIELDS} for row in reader]


def staged_records(chunks) -> list[dict]:
    rows = sorted(stage_files(chunks).rows.collect())
    assert [row.id for row in rows] == list(range(1, len(rows) + 1))
    return [json.loads(row.raw_json) for row in rows]


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    records = [
        *generate_fuzzed_records(500),
        ("",) * 9,
        ('long, "text"\n' * 50_000,) * 9,
    ]
    write_feed(create_df(spark, schemas.FEED, records), f"{tmp_path}/new folder/feed")
    assert_rows(read_feed(spark, f"{tmp_path}/new folder/feed"), records)


def test_written_feed_is_readable_by_python_csv(spark, tmp_path):
    records = generate_fuzzed_records(200)
    files = Path(
        write_feed(create_df(spark, schemas.FEED, records), str(tmp_path))
    ).glob("*.csv")
    contents = [file.read_bytes().decode() for file in files]
    assert all(content.startswith(HEADER + "\n") for content in contents)
    actual = [
        tuple(row.values()) for content in contents for row in read_with_python(content)
    ]
    assert sorted(actual) == sorted(records)


def test_write_feed_overwrites_previous_feed_even_with_empty_input(spark, tmp_path):
    for records in (generate_fuzzed_records(5), generate_fuzzed_records(2), []):
        write_feed(create_df(spark, schemas.FEED, records), str(tmp_path))
        assert_rows(read_feed(spark, str(tmp_path)), records)


@pytest.mark.parametrize("same_process", [True, False])
def test_readers_see_only_latest_committed_feed(
    spark, tmp_path, monkeypatch, same_process
):
    def make_feed(count: int):
        return create_df(spark, schemas.FEED, [tuple("123456789")] * count)

    write_feed(make_feed(5), str(tmp_path))
    with pytest.raises(PySparkException, match="lost"):
        failing = make_feed(1).selectExpr(
            "* EXCEPT (url)", "string(raise_error('lost')) AS url"
        )
        write_feed(failing, str(tmp_path))
    assert spark.read.csv(str(tmp_path), header=True).count() == 5
    if not same_process:
        monkeypatch.setattr(filesystem, "_own", set())
    write_feed(make_feed(3), str(tmp_path))
    assert spark.read.csv(str(tmp_path), header=True).count() == 3
    assert len({file.parent for file in tmp_path.rglob("*.csv")}) == (
        1 if same_process else 2
    )


def test_rejects_folder_mixing_delivered_files_and_written_feed(spark, tmp_path):
    write_feed(
        create_df(spark, schemas.FEED, generate_fuzzed_records(2)), str(tmp_path)
    )
    (tmp_path / "9.csv").write_text(HEADER)
    with pytest.raises(ValueError, match="9.csv"):
        stage_folder(spark, str(tmp_path))


@pytest.mark.parametrize("lines_per_piece", [1, 3, 8191])
def test_unbalanced_quotes_parse_consistently_across_chunk_sizes(
    spark, tmp_path, monkeypatch, lines_per_piece
):
    rng = random.Random(4)
    tokens = ['"', '"', ',"', '",', ",", "\n", "\r\n", 'R16" wheels', "a"]
    headers = [HEADER, "\n" * 5 + HEADER, f'"long\n\n\n\nname",{HEADER}']
    contents = [
        f"{rng.choice(headers)}\n{''.join(rng.choices(tokens, k=size * 25))}end"
        for size in range(40)
    ]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_bytes(content.encode())
    monkeypatch.setattr(csv_feed, "LINES_PER_PIECE", lines_per_piece)
    chunks = read_chunks(spark, str(tmp_path))
    assert chunks.filter(f"size(records) > {lines_per_piece}").isEmpty()
    assert staged_records(chunks) == [
        row for text in contents for row in read_with_python(text)
    ]


def test_missing_folder_or_column_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_feed(spark, f"{tmp_path}/absent")
    (tmp_path / "short.csv").write_text(
        HEADER.replace("price,", "") + "\n1,u,t,2020,5,c,s,d\n"
    )
    with pytest.raises(PySparkException, match="short.csv lacks the columns price"):
        read_feed(spark, str(tmp_path)).collect()


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    content = f'{HEADER}\n1,u,17" wheels,2020\n2,u,"a,\nb",18" tyres\n'
    (tmp_path / "1.csv").write_text(content)
    assert staged_records(read_chunks(spark, str(tmp_path))) == read_with_python(
        content
    )


def test_delivered_files_are_staged_in_order_using_per_file_headers(spark, tmp_path):
    files = generate_edge_case_tables(seed=1)["feed_files"]
    folder = tmp_path / "доставка 1"
    unpack_files(create_df(spark, schemas.FEED_FILES, files), str(folder))
    assert {int(f.stem): f.read_bytes().decode() for f in folder.iterdir()} == dict(
        files
    )
    expected = [
        row for _, content in sorted(files) for row in read_with_python(content)
    ]
    assert staged_records(read_chunks(spark, str(folder))) == expected


def test_small_files_are_compacted_without_splitting(spark, tmp_path):
    record = '1,u,"two\nlines"\n'
    contents = ["", HEADER, *[f"{HEADER}\n{record * (i % 5)},,\n" for i in range(98)]]
    for file_id, content in enumerate(contents):
        (tmp_path / f"{file_id}.csv").write_text(content)
    with (
        default_setting(spark, "spark.sql.files.minPartitionNum", "1"),
        default_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"),
    ):
        chunks = read_chunks(spark, str(tmp_path))
    chunk_files = chunks.inputFiles()
    assert len(chunk_files) == len({Path(file).parent for file in chunk_files})
    assert chunks.count() == 99
    assert staged_records(chunks) == [
        row for text in contents for row in read_with_python(text)
    ]


def test_read_chunks_preserves_session_config(spark, tmp_path):
    (tmp_path / "1.csv").write_text(HEADER)
    open_cost_key = "spark.sql.files.openCostInBytes"
    with default_setting(spark, open_cost_key, "1m"):
        read_chunks(spark, str(tmp_path))
        assert spark.conf.get(open_cost_key) == "1m"
    read_chunks(spark, str(tmp_path))
    assert spark.conf.get(open_cost_key, None) is None


def test_skipped_files_are_listed_without_rescanning_chunks(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "1.csv").write_text(f"{HEADER}\n1,u\n")
    (tmp_path / "2.csv").write_text(HEADER.replace("price,", "") + "\n1,u" * 5)
    monkeypatch.setattr(csv_feed, "LINES_PER_PIECE", 2)
    chunks = read_chunks(spark, str(tmp_path))
    skipped = stage_files(chunks).skipped
    assert skipped.collect() == [("2.csv", ["price"])]
    assert set(skipped.inputFiles()).isdisjoint(chunks.inputFiles())


@pytest.mark.usefixtures("either_join")
def test_large_files_are_split_on_record_boundaries(spark, tmp_path, monkeypatch):
    contents = []
    for line_ending, count in (("\r\n", 400), ("\n", 3), ("\n", 300)):
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=line_ending)
        writer.writerows([FEED_FIELDS[::-1], *generate_fuzzed_records(count)])
        contents.append(buffer.getvalue().removesuffix(line_ending))
        (tmp_path / f"{len(contents)}.csv").write_bytes(contents[-1].encode())

    monkeypatch.setattr(csv_feed, "LINES_PER_PIECE", 7)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        chunks = read_chunks(spark, str(tmp_path))
        assert chunks.count() > 50
        assert staged_records(chunks) == [
            row for text in contents for row in read_with_python(text)
        ]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_read_feed_preserves_arbitrary_text_in_delivered_file(spark, tmp_path, quoting):
    buffer = io.StringIO()
    records = generate_fuzzed_records(3000)
    csv.writer(buffer, quoting=quoting).writerows([FEED_FIELDS, *records])
    (tmp_path / "1.csv").write_bytes(buffer.getvalue().encode())
    assert_rows(read_feed(spark, str(tmp_path)), records)


def test_read_feed_ignores_extra_leading_columns(spark, tmp_path):
    buffer = io.StringIO()
    extra_columns = [f'note, "{i}"' for i in range(150)]
    csv.writer(buffer).writerows(
        [*extra_columns, *record]
        for record in [FEED_FIELDS, *generate_fuzzed_records(9)]
    )
    (tmp_path / "1.csv").write_bytes(buffer.getvalue().encode())
    assert_rows(read_feed(spark, str(tmp_path)), generate_fuzzed_records(9))


def test_file_audit_matches_sql_for_multi_chunk_files(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(csv_feed, "LINES_PER_PIECE", 5)
    audit = feed_file_audit(spark, awkward_dir)
    assert_matches_sql(audit, load_plan_sql("feed_file_audit"), awkward_dir)


@pytest.mark.usefixtures("either_join")
def test_written_feed_gets_contiguous_ids_when_scan_partitioning_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_feed, "RECORDS_PER_FILE", 7)
    records = generate_fuzzed_records(200)
    write_feed(create_df(spark, schemas.FEED, records), str(tmp_path))
    staged = stage_folder(spark, str(tmp_path))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        rows = sorted(staged.rows.collect())
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert [row.id for row in rows] == list(range(1, 201)) and staged.skipped.isEmpty()
    assert sorted(tuple(json.loads(row.raw_json).values()) for row in rows) == sorted(
        records
    )
