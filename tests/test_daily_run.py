"""Test the daily run's handling of reruns, failures, restarts and rejected batches."""

from decimal import Decimal
from uuid import uuid4

import pytest

from forecourt import schemas
from forecourt.etl import daily
from forecourt.etl.daily import DailyRun
from forecourt.etl.mart import price_mart
from forecourt.sources.generator import CITIES, generate_offers
from forecourt.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.rows import LOAD_TIME, RUN_DATE, create_df, listing, make_staging_row

HEADER = ",".join(schemas.FEED_FIELDS)


def open_run(spark, base_dir) -> DailyRun:
    """Create a run with the same directory but a fresh namespace, simulating a new application."""
    return DailyRun(
        Warehouse(spark, f"{base_dir}/warehouse", f"test_{uuid4().hex}"), RUN_DATE
    )


def fail(*_):
    raise OSError("storage lost")


def layer_row_counts(report: daily.PostRunChecks) -> list[int]:
    assert all(layer["row_count"] == (layer["max_id"] or 0) for layer in report.layers)
    return [layer["row_count"] for layer in report.layers]


@pytest.fixture
def run(spark, tmp_path):
    return open_run(spark, tmp_path)


@pytest.fixture
def filled_run(spark, run):
    run.warehouse.ods.replace(
        create_df(spark, schemas.ODS, [listing(1), listing(7, brand="Old")])
    )
    run.build_mart()
    return run


def test_rerun_overwrites_all_layers_and_updates_catalog(spark, run, tmp_path):
    for num_offers, expected in ((50, [50, 50, 1]), (0, [0, 0, 0])):
        report = run.run(
            run.steps(f"{tmp_path}/feed", generate_offers(spark, num_offers))
        )
        assert layer_row_counts(report) == expected
        assert (
            spark.sql(f"SELECT count(*) FROM {run.warehouse.ods.name}").first()[0]
            == num_offers
        )
    assert spark.table(run.warehouse.mart.name).schema == schemas.MART


def test_failed_step_is_retried_once_before_aborting_run(run):
    calls = []

    def make_step(name: str, num_failures: int):
        def run_step():
            calls.append(name)
            if calls.count(name) <= num_failures:
                fail()

        return run_step

    with pytest.raises(OSError):
        run.run(
            {"a": make_step("a", 1), "b": make_step("b", 2), "c": make_step("c", 0)}
        )
    assert calls == ["a", "a", "b", "b"]


def test_restart_resumes_failed_run_without_reloading(spark, run, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "1.csv").write_text(
        f"{HEADER}\n1,a,Lada Niva,2020,5,1\n2,a,Lada Niva,2020,6,1\n"
    )
    (feed_dir / "2.csv").write_text("listing_id,url\n3,b\n")
    with pytest.raises(OSError):
        run.run({**run.steps(str(feed_dir)), "clean": fail}, run_id="today")
    assert run.warehouse.ods.read().isEmpty() and run.warehouse.mart.read().isEmpty()
    assert (
        spark.table(f"{run.warehouse.namespace}.skipped_files").first().file == "2.csv"
    )

    restarted = open_run(spark, tmp_path)
    report = restarted.run(
        {**restarted.steps(str(feed_dir)), "load": fail}, run_id="today"
    )
    assert layer_row_counts(report) == [2, 1, 1]
    assert spark.table(restarted.warehouse.staging.name).count() == 2


@pytest.mark.parametrize("skipped", [0, 2])
def test_load_warns_about_skipped_files(run, tmp_path, caplog, skipped):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for file_id in range(skipped):
        (feed_dir / f"{file_id}.csv").write_text("listing_id,url\n3,b\n")
    with caplog.at_level("WARNING", "forecourt"):
        assert run.load(str(feed_dir))["row_count"] == 0
    assert [int(line.split()[0]) for line in caplog.messages] == (
        [skipped] if skipped else []
    )


def test_strict_refresh_rejects_batch_with_one_invalid_row(spark, filled_run):
    # The invalid values are synthetic.
    violations = {
        "malformed_rows": {"year_raw": "2020.0"},
        "overlong_rows": {"title": "x" * 51},
        "duplicate_urls": {"url": "u1"},
    }
    for cause, overrides in violations.items():
        batch = create_df(
            spark,
            schemas.STAGING,
            [make_staging_row(1), make_staging_row(2, **overrides)],
        )
        assert filled_run.refresh_strictly(batch).causes == {cause: 1}
    assert_rows(filled_run.warehouse.ods.read().select("id"), [(1,), (7,)])
    assert filled_run.warehouse.mart.read().count() == 2


def test_strict_refresh_commits_both_tables_or_neither(spark, filled_run, monkeypatch):
    rows = [
        make_staging_row(1),
        make_staging_row(2, url="u1", price_raw="NaN"),
        make_staging_row(3, url=None),
        make_staging_row(4, url=None),
    ]
    batch = create_df(spark, schemas.STAGING, rows)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "price_mart", fail)
        filled_run.refresh_strictly(batch)
    assert filled_run.warehouse.ods.read().count() == 2

    assert not filled_run.refresh_strictly(batch).causes
    assert filled_run.warehouse.ods.read().count() == 3
    assert_rows(
        filled_run.warehouse.mart.read().select("brand", "listings_count"),
        [("Lada", 3)],
    )


def test_merge_is_retryable_and_idempotent(spark, filled_run, monkeypatch):
    warehouse = filled_run.warehouse
    rows = [
        make_staging_row(3, url="new"),
        make_staging_row(2, url="u7", price_raw="5"),
        make_staging_row(4, url=None),
    ]
    batch = create_df(spark, schemas.STAGING, rows)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(daily, "update_mart", fail)
        filled_run.merge(batch, with_mart=True)
    assert_rows(warehouse.ods.read().select("brand"), [("Lada",), ("Old",)])

    created_at = listing(1)["created_at"]
    expected = [
        (1, Decimal(10**6), created_at),
        (7, Decimal(5), created_at),
        (8, Decimal(10**6), LOAD_TIME),
    ]
    for with_mart in (True, False):
        ods = filled_run.merge(batch, with_mart)
        assert_rows(ods.select("id", "price_rub", "created_at"), expected)
    assert_rows(warehouse.mart.read(), price_mart(ods, RUN_DATE).collect())
    assert_rows(
        warehouse.quarantine.read().select("id", "reason"), [(4, "missing_url")]
    )


def test_warehouse_rejects_sql_injection_in_namespace(spark, tmp_path):
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "a; DROP DATABASE b")


def test_generated_offers_match_formula_and_are_deterministic(spark):
    offers = generate_offers(spark, 3000, seed=1, years=(2000, 2024)).collect()
    assert [offer.listing_id for offer in offers] == list(range(1, 3001))
    assert generate_offers(spark, 7, seed=1, years=(2000, 2024)).collect() == offers[:7]
    assert generate_offers(spark, 7, seed=2, years=(2000, 2024)).collect() != offers[:7]
    assert {offer.year for offer in offers} == set(range(2000, 2025))
    assert {offer.city for offer in offers} == set(CITIES)
    assert sum(offer.seller_type == "Автосалон" for offer in offers) == pytest.approx(
        2000, abs=100
    )
    assert (
        min(o.price for o in offers) == 800_000
        and min(o.mileage for o in offers) == 5000
    )
    for offer in offers:
        age = 2024 - offer.year
        assert -5000 <= offer.mileage - age * 15_000 <= 10_000
        noise = offer.price - (2_500_000 - age * 150_000 - offer.mileage)
        assert abs(noise) <= 100_000 or offer.price == 800_000


def test_run_logs_ods_profile_and_mart_sample_on_completion(
    spark, run, tmp_path, caplog
):
    with caplog.at_level("INFO", "forecourt"):
        checks = run.run(run.steps(f"{tmp_path}/feed", generate_offers(spark, 50)))
    assert checks.ods_profile["unique_cities"] == len(CITIES)
    assert (checks.mart_sample["model"], checks.mart_sample["listings_count"]) == (
        "Camry,",
        50,
    )
    assert {line.split(":")[0] for line in caplog.messages[-3:]} == {
        "Layers",
        "ODS",
        "Mart sample",
    }


def test_replay_recovers_alternate_number_formats_only_once(spark, run):
    rows = [
        make_staging_row(
            1,
            price_raw="1\xa0250 000,5 ₽",
            year_raw="2019.0 г.",
            mileage_raw="45 000 км",
        ),
        make_staging_row(2, price_raw="900₽", url="u1"),
        make_staging_row(3, price_raw="900₽", url="u9"),
        make_staging_row(4, price_raw="1,250"),
        make_staging_row(5, mileage_raw="км"),
        make_staging_row(6, year_raw="1985г."),
        make_staging_row(7, mileage_raw="7.0", url=None),
        make_staging_row(8, price_raw=""),
        make_staging_row(9),
    ]
    staging = create_df(spark, schemas.STAGING, rows)
    run.clean(staging)
    reject_reasons = [
        "duplicate_url",
        "duplicate_url",
        "malformed",
        "missing",
        "year_range",
    ]
    assert_rows(
        run.replay(staging),
        [
            (1, "recovered", 2, 2019, Decimal("1250000.50"), 45_000),
            (7, "recovered", 3, 2020, Decimal(1_000_000), 7),
            *[
                (i, outcome, None, None, None, None)
                for i, outcome in enumerate(reject_reasons, 2)
            ],
        ],
    )
    assert run.replay(staging).count() == len(reject_reasons)
    assert_rows(
        run.warehouse.ods.read().select("id", "url"), [(1, "u9"), (2, "u1"), (3, None)]
    )
    quarantined = [
        (row["id"], row["price_raw"]) for row in rows if row["id"] not in (1, 7, 9)
    ]
    assert_rows(run.warehouse.quarantine.read().select("id", "price_raw"), quarantined)
