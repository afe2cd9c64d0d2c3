"""Integration tests that run CLI commands in sequence, as a scheduler would."""

from datetime import date
from uuid import uuid4

import pytest

from forecourt import schemas
from forecourt.cli import EXIT_BATCH_REJECTED, main
from forecourt.etl.history import History
from forecourt.plans.catalog import all_plans
from forecourt.sources.tables import Table
from forecourt.streaming.ingest import CurrentListings
from tests.rows import create_df, make_ods_with_prices, make_feed_record

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def namespace():
    return f"cli_{uuid4().hex}"


@pytest.fixture
def warehouse(tmp_path, namespace):
    return ["--warehouse", f"{tmp_path}/warehouse", "--namespace", namespace]


def test_replay_curate_and_dump_succeed_after_run(
    spark, tmp_path, warehouse, namespace
):
    assert main(["run", *warehouse, "--feed", f"{tmp_path}/feed", "--generate"]) == 0
    create_df(spark, schemas.CATALOG, [(7, "Toyota", "Camry", None)]).write.parquet(
        f"{tmp_path}/cars"
    )
    assert main(["replay", *warehouse]) == 0
    assert main(["curate", *warehouse, "--catalog", f"{tmp_path}/cars"]) == 0
    assert spark.table(f"{namespace}.curated_summary").first()[:4] == (
        7,
        "Toyota",
        "Camry",
        50,
    )
    assert main(["dump", *warehouse, "--folder", f"{tmp_path}/dump"]) == 0
    assert {file.stem for file in tmp_path.glob("dump/*/*.sql")} == {
        "staging",
        "ods",
        "mart",
    }


def test_superseded_versions_are_listed_but_not_deleted(tmp_path, warehouse, capsys):
    version_dirs = [
        tmp_path / f"warehouse/ods/version=0000000{version}" for version in (1, 2, 3)
    ]
    hidden_feed_dir = tmp_path / "feed/.version=00000001"
    for version_dir in [*version_dirs, hidden_feed_dir]:
        version_dir.mkdir(parents=True)
        (version_dir / "_PUBLISHED").touch()
    assert main(["superseded", *warehouse, "--feed", f"{tmp_path}/feed"]) == 0
    assert capsys.readouterr().out.split() == [
        str(version_dirs[0]),
        str(hidden_feed_dir),
    ]
    assert version_dirs[0].exists()


def test_query_reads_stored_history_after_retention(spark, tmp_path):
    records_df = create_df(
        spark, schemas.FEED_ARCHIVE, [make_feed_record(1, 1), make_feed_record(2, 20)]
    )
    History(spark, f"{tmp_path}/history").rebuild_observations(records_df)
    assert (
        main(["retain", "--folder", f"{tmp_path}/history", "--date", "2024-04-10"]) == 0
    )
    options = ["--history", f"{tmp_path}/history", "--output", f"{tmp_path}/out"]
    assert main(["query", "listing_lifetimes", "--data", "absent", *options]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").first().first_seen == date(2024, 3, 20)


def test_extract_and_load_run_as_separate_steps(spark, tmp_path, warehouse, namespace):
    feed_args = ["--feed", f"{tmp_path}/feed"]
    assert main(["extract", *feed_args, "--generate", "7"]) == 0
    assert main(["load", *warehouse, *feed_args, "--table", "trial"]) == 0
    assert spark.table(f"{namespace}.trial").count() == 7


def test_rejected_batch_returns_dedicated_exit_code(
    spark, tmp_path, warehouse, namespace
):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    (feed_dir / "a.csv").write_text(
        ",".join(schemas.FEED_FIELDS) + "\n1,u,Lada Niva,2020,5,1" * 2
    )
    assert main(["load", *warehouse, "--feed", str(feed_dir)]) == 0
    assert main(["transform", *warehouse, "--strict"]) == EXIT_BATCH_REJECTED
    assert main(["merge", *warehouse]) == 0
    assert spark.table(f"{namespace}.mart").first().listings_count == 1


def test_export_of_missing_layer_raises_instead_of_truncating_target(
    warehouse, database_url
):
    with pytest.raises(FileNotFoundError):
        main(["export", "ods", *warehouse, "--url", database_url, "--table", "ods"])


def test_stream_and_history_commands_ingest_feed_records(spark, tmp_path):
    inbox_dir, stream_dir, history_dir = (
        f"{tmp_path}/{name}" for name in ("inbox", "live", "past")
    )
    create_df(
        spark, schemas.FEED_ARCHIVE, [make_feed_record(1, 1), make_feed_record(2, 2)]
    ).write.parquet(inbox_dir)
    assert (
        main(["stream", "listings", "--inbox", inbox_dir, "--folder", stream_dir]) == 0
    )
    assert CurrentListings(spark, stream_dir).result().first().record_id == 2
    assert main(["history", "--records", inbox_dir, "--folder", history_dir]) == 0
    assert History(spark, history_dir).marts.read().count() == 2


def test_query_prints_plan_results(awkward_dir, capsys):
    assert main(["query", "ods_profile", "--data", awkward_dir]) == 0
    assert "total_cleaned" in capsys.readouterr().out


def test_sql_resolves_tables_not_registered_in_catalog(spark, tmp_path, warehouse):
    Table(spark, f"{tmp_path}/warehouse/ods", schemas.ODS).replace(
        make_ods_with_prices(spark, [5, 7])
    )
    statement = "SELECT sum(price_rub) AS total FROM ods"
    assert main(["sql", statement, *warehouse, "--output", f"{tmp_path}/result"]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").first().total == 12
    assert spark.catalog.currentDatabase() == "default"


def test_query_help_lists_all_plans(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}\n" in help_text for name in all_plans())
