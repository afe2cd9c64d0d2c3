import duckdb
import pytest

from forecourt.llm import sql
from forecourt.llm.__main__ import main
from tests.llm.corpora import sort_rows


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        ("exact_copies", sql.EXACT_COPIES_SQL),
        ("deduplicated_passages", sql.DEDUPLICATED_PASSAGES_SQL),
    ],
    ids=["exact copies", "passages"],
)
def test_cli_output_matches_reference_sql(spark, sample_dir, tmp_path, job, statement):
    main([job, "--data", sample_dir, "--output", f"{tmp_path}/result"])
    output_df = spark.read.parquet(f"{tmp_path}/result")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(statement)
        assert output_df.columns == expected.columns
        assert sort_rows(output_df.collect()) == sort_rows(expected.fetchall())
