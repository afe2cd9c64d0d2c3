"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir), where `sf_dir` is the data directory. Each reads
the full output of the previous stage, and all but the last preserve the schema of `docs`.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import plans
from forecourt.llm.corpus import store
from forecourt.llm.exact_dedup import drop_exact_duplicates
from forecourt.llm.quality_rules import drop_low_quality_documents
from forecourt.llm.secret_scan import redact_secrets
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.session import build_session
from forecourt.sources.scratch import release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base check or a rule learned from the labels in `sf_dir`."""
    return drop_low_quality_documents(docs, plans.learned_rules(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates using SimHash, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` for redacted texts. No documents are dropped."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact_secrets(docs, plans.secret_scanner(), length_column=length_column)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return plans.packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in `sf_dir`, materializing each stage's output.

    The first stage drops null and empty texts, and the second drops duplicate rows. The result is
    empty if the input is empty or every document is filtered out.
    """
    docs = plans.read_table(spark, sf_dir)
    materialized = []
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
        release(*materialized)
        materialized = [docs]
    return docs


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packing layout")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
