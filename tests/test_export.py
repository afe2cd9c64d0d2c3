"""Test the bulk-load export by loading its files into DuckDB."""

from datetime import datetime
from decimal import Decimal

import duckdb
import pytest

from forecourt import schemas
from forecourt.etl.export import export_layers
from tests.compare import assert_rows
from tests.rows import create_df, listing

TITLES = [None, "", " ", '"', "back\\slash", "two\r\nlines, я", "null"]


def test_export_loads_losslessly_with_generated_ddl(spark, tmp_path):
    timestamp = datetime(2024, 6, 1, 8, 0, 0, 123456)
    rows = [
        listing(i, "0.01", title=title, created_at=timestamp)
        for i, title in enumerate(TITLES)
    ]
    ods = create_df(spark, schemas.ODS, rows)
    export_layers(str(tmp_path), ods=ods.limit(1))
    manifest = export_layers(str(tmp_path), ods=ods).drop("table_name")
    assert_rows(
        manifest.filter(
            "column_name IN ('id', 'url', 'title', 'city', 'price_rub', 'created_at')"
        ),
        [
            ("id", True, False, None, 7, 0, 7, 21),
            ("url", False, True, None, 7, 0, 7, 14),
            ("title", False, False, None, 7, 1, 6, 29),
            ("city", False, False, 100, 7, 0, 1, 42),
            ("price_rub", False, False, None, 7, 0, 1, Decimal("0.07")),
            ("created_at", False, False, None, 7, 0, 1, None),
        ],
    )
    [export_dir] = tmp_path.iterdir()
    with duckdb.connect() as conn:
        conn.execute((export_dir / "ods.sql").read_text())
        options = "HEADER, ALLOW_QUOTED_NULLS false, AUTO_DETECT false"
        conn.execute(f"COPY ods FROM '{export_dir}/ods/*.csv' ({options})")
        assert_rows(ods, conn.sql("FROM ods").fetchall())
