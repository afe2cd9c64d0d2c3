import pytest

import corpus_pipeline
from forecourt.llm.corpus import store
from tests.llm.corpora import id_order, make_edge_case_docs, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def write_input_tables(spark, data_dir, docs, labels) -> str:
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in docs]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(100 + n, 80)) for n in range(6)]
    low_quality = [
        (10 + n, generate_text(200 + n, 80).replace(" ", "$$$ ")) for n in range(6)
    ]
    duplicates = [
        (20, clean[0][1].upper()),
        (21, clean[1][1].replace(" ", "\n")),
        clean[2],
    ]
    # This is a dummy password for the test.
    secret_doc = (30, f"{generate_text(300, 80)} password=correct-horse")
    docs = [
        *clean,
        *low_quality,
        *duplicates,
        secret_doc,
        (None, generate_text(400, 80)),
        *make_edge_case_docs(),
    ]
    labels = [(doc_id, int(doc_id < 10)) for doc_id, _ in clean + low_quality]
    data_dir = write_input_tables(spark, tmp_path, docs, labels)

    df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = store(stage(spark, df, data_dir))
        assert df.dtypes == input_df.dtypes
        ids_by_stage[name] = sorted((row.doc_id for row in df.collect()), key=id_order)
    assert ids_by_stage == {
        "quality_rules": [None, -7, 0, 1, 2, 2, 3, 4, 5, 20, 21, 30],
        "exact_dedup": [None, -7, 1, 2, 3, 4, 5, 20, 21, 30],
        "simhash_near_dedup": [None, -7, 1, 2, 3, 4, 5, 20, 30],
        "secret_scans": [None, -7, 1, 2, 3, 4, 5, 20, 30],
    }
    redacted = df.filter("doc_id = 30").first()
    assert (redacted.text, redacted.n_chars) == (
        f"{generate_text(300, 80)} [REDACTED]",
        len(redacted.text),
    )

    piece_columns = ["doc_id", "piece", "length", "ids_crc32"]
    pieces = (
        corpus_pipeline.best_fit_packing(spark, df, data_dir)
        .select(piece_columns)
        .collect()
    )
    assert {piece.doc_id for piece in pieces} == set(ids_by_stage["secret_scans"])
    assert set(
        corpus_pipeline.run(spark, data_dir).select(piece_columns).collect()
    ) == set(pieces)


@pytest.mark.parametrize(
    "docs", [[], [(1, None), (2, "too short")]], ids=["empty", "all poor"]
)
def test_returns_empty_output_without_valid_documents(spark, tmp_path, docs):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, docs, [])
        ).collect()
        == []
    )
