"""Small test corpora and edge-case rows that every operator must handle."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc original row digest fingerprint counts words lines line first pos col start end length "
    "piece ids slot kept secrets spans prefix_tokens segmentations page payload content a.b"
).split()


def create_corpus(
    spark: SparkSession, docs: list[Doc], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of `docs` with extra columns to expose column name collisions."""
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(partitions)
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic text from a synthetic vocabulary."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_docs() -> list[Doc]:
    """Return null, empty, blank and very long texts, duplicate rows, and duplicate or null IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "one"),
        (904, "Ünïcödé İİ ß ǅ 😀 no\xa0break\x85space\x1fand\x00nul é"),
        (905, generate_text(1, 30)),
        (905, generate_text(1, 30)),
        (906, generate_text(2, 30)),
        (906, generate_text(3, 30)),
        (None, generate_text(4, 30)),
        (None, None),
        (-7, generate_text(5, 60_000)),
    ]


def sort_rows(rows) -> list[tuple]:
    """Return rows as tuples in a deterministic order, regardless of value types."""
    return sorted(map(tuple, rows), key=repr)


def id_order(doc_id: int | None) -> tuple[bool, int]:
    """Return a nulls-first sort key for a document ID."""
    return doc_id is not None, doc_id or 0


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
