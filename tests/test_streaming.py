"""Test streaming jobs with late records, redeliveries and failures between write and commit."""

import json
import re
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from forecourt import schemas
from forecourt.streaming.alerts import OutlierAlerts, PriceDropAlerts
from forecourt.streaming.feed import StreamOutput, read_feed_stream, replay
from forecourt.streaming.health import FeedHealth
from forecourt.streaming.ingest import CurrentListings, StagingIngest
from forecourt.streaming.market import DailyModelPrices, ListingSpells, SearchBestOffers
from tests.compare import assert_rows
from tests.rows import create_df, make_ods_with_prices, make_feed_record


def march(day: int) -> date:
    return date(2024, 3, day)


def deliver(job, records: list[dict]) -> None:
    records_df = create_df(job.spark, schemas.FEED_ARCHIVE, records)
    records_df.coalesce(1).write.mode("append").parquet(f"{job.folder}/inbox")
    job.catch_up(read_feed_stream(job.spark, f"{job.folder}/inbox"))


def deliver_with_crash(job, records: list[dict]) -> None:
    """Fail after writing a micro-batch but before Spark commits it, then restart to replay it."""
    original_outputs = job.outputs

    def inject_failure(output: StreamOutput) -> StreamOutput:
        def write_and_fail(batch):
            output.store(batch)
            raise OSError("application lost")

        return StreamOutput(output.rows, write_and_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(
            job,
            "outputs",
            lambda feed: {
                n: inject_failure(o) for n, o in original_outputs(feed).items()
            },
        )
        deliver(job, records)
    job.catch_up(read_feed_stream(job.spark, f"{job.folder}/inbox"))


@pytest.fixture
def writes(spark, monkeypatch, capsys) -> list:
    """Capture each Parquet write's `path`, `plan`, `columns` and the path's resulting row `count`."""
    captured_writes = []
    original_write = DataFrameWriter.parquet

    def write_and_capture(writer, path):
        original_write(writer, path)
        df = writer._df
        df.explain("formatted")
        plan = capsys.readouterr().out
        count = spark.read.schema(df.schema).parquet(path).count()
        captured_writes.append(
            SimpleNamespace(path=path, plan=plan, columns=df.columns, count=count)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture)
    return captured_writes


def test_each_record_is_staged_exactly_once(spark, tmp_path):
    job = StagingIngest(spark, str(tmp_path))
    deliver(
        job,
        [make_feed_record(1), make_feed_record(1), make_feed_record(2, 30, url=None)],
    )
    deliver_with_crash(job, [make_feed_record(1), make_feed_record(3, parsing_date="")])
    staged_df = job.result().select("record_id", "parsing_date", "url")
    assert_rows(staged_df, [(1, march(1), "u1"), (2, march(30), None), (3, None, "u1")])


def test_raw_json_is_neither_shuffled_nor_sorted(spark, tmp_path, writes):
    job = StagingIngest(spark, str(tmp_path))
    null_record = {**dict.fromkeys(make_feed_record(2)), "record_id": 2}
    deliver(
        job,
        [make_feed_record(1), make_feed_record(1, arrived=2), null_record, null_record],
    )
    deliver(job, [null_record])
    staged_rows = sorted(job.result().select("record_id", "raw_json").collect())
    assert [json.loads(row.raw_json) for row in staged_rows] == [
        {name: record[name] for name in schemas.FEED_FIELDS}
        for record in (make_feed_record(1), null_record)
    ]
    plans = "".join(write.plan for write in writes if write.path == job.staging.folder)
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)\nInput \[\d+\]: (.*)", plans
    )
    assert shuffle_and_sort_inputs and not any(
        "raw_json" in columns for columns in shuffle_and_sort_inputs
    )


def test_late_record_updates_first_seen_but_not_current_state(spark, tmp_path):
    job = CurrentListings(spark, str(tmp_path))
    deliver(
        job,
        [
            make_feed_record(1, 10, price="900", city=None),
            make_feed_record(2, 11, price=""),
        ],
    )
    deliver_with_crash(
        job,
        [
            make_feed_record(3, 2, arrived=20),
            make_feed_record(4, url=""),
            make_feed_record(2, 11, price=""),
        ],
    )
    state_df = job.result().select("record_id", "first_seen", "price_rub", "city")
    assert_rows(state_df, [(1, march(2), Decimal(900), None)])
    assert_rows(
        job.quarantine.read().select("record_id", "reason"),
        [(2, "missing"), (4, "missing_url")],
    )


def test_lateness_depends_on_record_timestamps_not_batch_order(spark, tmp_path):
    job = DailyModelPrices(spark, str(tmp_path))
    deliver(job, [make_feed_record(1, price="100"), make_feed_record(2, 30)])
    deliver_with_crash(
        job,
        [
            make_feed_record(1, price="100"),
            make_feed_record(3, arrived=4, price="201"),
            make_feed_record(4, arrived=5),
        ],
    )
    daily_stats_df = job.result().select("report_date", "record_count", "avg_price")
    assert_rows(
        daily_stats_df,
        [(march(1), 2, Decimal("150.50")), (march(30), 1, Decimal(1_000_000))],
    )
    assert_rows(job.too_late.read().select("record_id"), [(4,)])


def test_price_drops_are_detected_across_batches(spark, tmp_path):
    job = PriceDropAlerts(spark, str(tmp_path))
    first_batch = [
        make_feed_record(1, 4, price="2000"),
        make_feed_record(2, 5, price="1000"),
    ]
    deliver(job, first_batch)
    late_record = make_feed_record(3, 2, arrived=6, price="10")
    correction = make_feed_record(4, 5, arrived=7, price="950")
    deliver_with_crash(
        job,
        [*first_batch, late_record, correction, make_feed_record(5, 8, price="902.51")],
    )
    alerts_df = job.result().select("record_id", "old_price", "new_price")
    assert_rows(
        alerts_df, [(2, Decimal(2000), Decimal(1000)), (4, Decimal(1000), Decimal(950))]
    )


def test_price_drop_alerts_materialize_batch_once(spark, tmp_path, writes):
    job = PriceDropAlerts(spark, str(tmp_path))
    deliver(
        job,
        [make_feed_record(1, 4, price="2000"), make_feed_record(2, 5, price="1000")],
    )
    intermediate_writes = [
        write for write in writes if not write.path.startswith(job.folder)
    ]
    assert (
        sum(
            write.count for write in intermediate_writes if "price_rub" in write.columns
        )
        == 2
    )


@pytest.mark.usefixtures("many_partitions")
def test_last_price_survives_compaction_and_duplicate_late_or_invalid_records(
    spark, tmp_path
):
    job = PriceDropAlerts(spark, str(tmp_path), buckets=4)
    job.last_prices.compact_after = 2
    alternating_prices = [
        make_feed_record(i, 5, price="1000" if i % 2 else "2000") for i in range(60)
    ]
    missing_url_records = [
        make_feed_record(60, url=None),
        make_feed_record(61, url=None, price="5"),
        make_feed_record(62, url=""),
    ]
    deliver(job, [*alternating_prices, *alternating_prices, *missing_url_records])
    deliver(
        job, [make_feed_record(63, 2, arrived=6, price="5000"), alternating_prices[0]]
    )
    deliver(job, [make_feed_record(64, 7, price=None)])
    deliver(job, [make_feed_record(65, 8, price="900")] * 2)
    expected = [*[(i, 2000, 1000) for i in range(1, 60, 2)], (65, 1000, 900)]
    assert_rows(job.result().select("record_id", "old_price", "new_price"), expected)
    assert_rows(job.last_prices.read().select("url", "record_id"), [("u1", 65)])


def test_outlier_alert_is_emitted_exactly_once(spark, tmp_path):
    job = OutlierAlerts(
        spark, str(tmp_path), make_ods_with_prices(spark, [90, 90, 100, 110, 110])
    )
    deliver(job, [make_feed_record(1, price="120"), make_feed_record(2, price="125")])
    deliver_with_crash(
        job,
        [
            make_feed_record(2, price="125"),
            make_feed_record(3, price="70"),
            make_feed_record(4, year="2019"),
        ],
    )
    assert_rows(job.result().select("record_id", "z_score"), [(2, 2.5), (3, -3.0)])


def test_late_record_merges_two_listing_sessions(spark, tmp_path):
    job = ListingSpells(spark, str(tmp_path))
    deliver(job, [make_feed_record(1, 1), make_feed_record(2, 7)])
    assert_rows(
        job.result(),
        [("u1", march(1), march(1), 1, True), ("u1", march(7), march(7), 1, False)],
    )
    deliver_with_crash(
        job,
        [
            make_feed_record(3, 4, arrived=30),
            make_feed_record(2, 7),
            make_feed_record(4, 11, url="u2"),
        ],
    )
    assert_rows(
        job.result(),
        [("u1", march(1), march(7), 3, True), ("u2", march(11), march(11), 1, False)],
    )


def test_best_offer_is_replaced_only_by_better_match(spark, tmp_path):
    search_rows = [
        (1, "Lada", "Niva", None, None, None, 0),
        (2, "Lada", "Niva", "volga", 2020, 2020, 3),
    ]
    regions_df = create_df(spark, schemas.REGIONS, [("Казань", "volga")])
    job = SearchBestOffers(
        spark,
        str(tmp_path),
        create_df(spark, schemas.SEARCHES, search_rows),
        regions_df,
    )
    deliver(job, [make_feed_record(5, price="500")])
    deliver_with_crash(
        job,
        [make_feed_record(6, price="500"), make_feed_record(7, price="400", city=None)],
    )
    assert_rows(job.result().select("search_id", "record_id"), [(1, 7), (2, 5)])


def test_feed_health_ignores_duplicates_and_session_time_zone(spark, tmp_path):
    dst_gap_hour = datetime(2024, 3, 10, 2)  # DST skips this hour in America/St_Johns.
    first_batch = [
        make_feed_record(1, 1),
        make_feed_record(2, 10, received_at=dst_gap_hour),
    ]
    late_invalid_record = make_feed_record(
        3, 7, received_at=dst_gap_hour.replace(minute=59), price=""
    )
    job = FeedHealth(spark, str(tmp_path))
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        deliver(job, first_batch)
        deliver_with_crash(job, [*first_batch, late_invalid_record])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_rows(
        job.result(),
        [(datetime(2024, 3, 1, 9), 1, 0, 0, 0), (dst_gap_hour, 2, 1, 1, 3)],
    )


def test_replaying_empty_archive_returns_empty_table(spark, tmp_path):
    result_df = replay(
        StagingIngest(spark, str(tmp_path)), create_df(spark, schemas.FEED_ARCHIVE, [])
    )
    assert result_df.columns == schemas.LIVE_STAGING.names and result_df.isEmpty()


def test_feed_health_counts_each_record_once_regardless_of_age(spark, tmp_path):
    job = FeedHealth(spark, str(tmp_path))
    future_timestamp = datetime(2030, 1, 1)
    deliver(
        job, [make_feed_record(1, 1), make_feed_record(2, received_at=future_timestamp)]
    )
    deliver(
        job, [make_feed_record(1, 1), make_feed_record(3, 1), make_feed_record(4, 5)]
    )
    expected = [
        (datetime(2024, 3, 1, 9), 2),
        (datetime(2024, 3, 5, 9), 1),
        (future_timestamp, 1),
    ]
    assert_rows(job.result().select("arrival_hour", "records"), expected)


def test_daily_prices_deduplicate_records_regardless_of_age(spark, tmp_path):
    job = DailyModelPrices(spark, str(tmp_path))
    future_record = make_feed_record(
        2, parsing_date="2030-01-01", received_at=datetime(2030, 1, 1)
    )
    for batch in ([make_feed_record(1)], [future_record], [make_feed_record(1)] * 1000):
        deliver(job, batch)
    daily_stats_df = job.result().select("report_date", "record_count")
    assert_rows(daily_stats_df, [(march(1), 1), (date(2030, 1, 1), 1)])
    assert not list(tmp_path.glob("checkpoints/*/state"))
