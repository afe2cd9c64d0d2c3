"""Predefined corpus jobs, each a function of (spark, data_dir).

The data directory holds `documents` (doc_id, text), `labels` (doc_id, quality) and `pages`
(page_id, url, html), each as `<name>.parquet`. Vocabularies are read from `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import packing, sentence_pieces, token_counts, warc
from forecourt.llm.corpus import single_spaced, tokenizer_file, sanitize_text
from forecourt.llm.decision_lists import Rule
from forecourt.llm.exact_dedup import find_exact_copies
from forecourt.llm.line_dedup import remove_repeated_lines
from forecourt.llm.quality_rules import fit_quality_rules, evaluate_quality
from forecourt.llm.secret_scan import PATTERN_KINDS, SecretScanner, with_secrets
from forecourt.llm.simhash import find_near_copies
from forecourt.llm.substring_dedup import remove_repeated_passages
from forecourt.sources.scratch import scratch_path

SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 1024
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def learned_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    """Fit quality rules on the labelled documents in the data directory."""
    return fit_quality_rules(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def secret_scanner() -> SecretScanner:
    """Create a secret scanner with the default vocabulary and thresholds."""
    return SecretScanner(tokenizer_file("byte_bpe_50k.tiktoken"))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each piece's sequence placement, replacing its token ids with a CRC32 checksum."""
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_LENGTH
    )
    checksummed_df = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed_df, SEQUENCE_LENGTH)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip boilerplate by removing lines within one word edit of an earlier line."""
    return remove_repeated_lines(read_table(spark, data_dir), max_edits=1, min_words=8)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document is retained."""
    duplicates_df = find_exact_copies(read_table(spark, data_dir))
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's top three segmentations and check that they round-trip."""
    encoded_df = sentence_pieces.with_segmentations(
        read_table(spark, data_dir),
        tokenizer_file("piece_bpe_32k.model"),
        n_best=3,
        verify=True,
    )
    # With an inner explode, Spark would encode each text a second time to filter out empty results.
    ranked_df = encoded_df.select(
        "doc_id", F.posexplode_outer("segmentations").alias("nth", "found")
    )
    return ranked_df.select(
        "doc_id",
        (F.col("nth") + 1).alias("rank"),
        F.size("found.ids").cast("long").alias("n_pieces"),
        "found.*",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and the rules learned from the labels."""
    return evaluate_quality(read_table(spark, data_dir), learned_rules(spark, data_dir))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of at least 20 words and hash the remaining text."""
    # Newlines are by far the most common non-space whitespace, and a literal replace beats a regex.
    normalized_text = single_spaced(F.replace("text", F.lit("\n"), F.lit(" ")))
    return remove_repeated_passages(
        read_table(spark, data_dir), window_words=20
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC with deduplicated payloads, then read back and index the records."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_warc(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return warc.index_pages(warc.read_warc(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return packing_layout(read_table(spark, data_dir))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and report how many characters fit within the token limit."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return token_counts.with_prefix_counts(
        read_table(spark, data_dir), tokenizer
    ).select(
        "doc_id",
        F.octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        token_counts.total_tokens().alias("n_tokens"),
        (token_counts.total_tokens() > TOKEN_LIMIT).alias("over_limit"),
        token_counts.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document without exposing their values."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return with_secrets(read_table(spark, data_dir), secret_scanner()).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and assign its near-duplicate cluster."""
    clusters_df = find_near_copies(
        read_table(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
