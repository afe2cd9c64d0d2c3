import random

import pytest
from tokenizers import Tokenizer

from forecourt.llm import plans, token_counts
from forecourt.llm.corpus import tokenizer_file
from forecourt.llm.token_counts import with_prefix_counts
from tests.llm.corpora import sort_rows, create_corpus, make_edge_case_docs

TEXT_FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        "\x1c",
        "\N{IDEOGRAPHIC SPACE}",
    ],
    *[
        "'",
        "'s",
        "'re",
        "'ll",
        "'ve",
        "r",
        "e",
        "until",
        "The",
        "information",
        "aaaa",
        "ß",
        "é",
    ],
    *[
        "日本語",
        "привет",
        "😀",
        "12",
        "²",
        "_",
        ".",
        "...",
        "»",
        "====",
        "\x00",
        "<|endoftext|>",
        "<|",
    ],
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_prefix_counts_match_encoding_each_prefix_separately(spark, path, count):
    rng = random.Random(8)
    docs = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 14))) for n in range(1500)]
    for row in with_prefix_counts(create_corpus(spark, docs), path).collect():
        prefixes = [row.text[:end] for end in range(len(row.text) + 1)]
        assert row.prefix_tokens == list(map(count, prefixes)), row.text


def test_truncation_and_prefix_lookup_handle_non_monotonic_counts(spark, path, count):
    text = "Wait until unbelievable 😀 things"
    prefix_counts = [count(text[:end]) for end in range(len(text) + 1)]
    assert prefix_counts != sorted(prefix_counts)
    budgets_df = spark.range(-1, 40).selectExpr("id", f"'{text}' AS text")
    result_df = with_prefix_counts(budgets_df, path).select(
        "id",
        token_counts.truncate_to_tokens(budgets_df.id),
        token_counts.tokens_in_prefix(budgets_df.id),
    )
    for budget, truncated, n_tokens in result_df.collect():
        lengths_within_budget = [
            end for end, n in enumerate(prefix_counts) if n <= max(budget, 0)
        ]
        assert truncated == text[: lengths_within_budget[-1]]
        assert n_tokens == count(text[: max(budget, 0)])


def test_edge_case_docs_and_empty_corpus(spark, path, count):
    docs = [*make_edge_case_docs(), (1, "a" * 100_000), (2, " " * 50_000)]
    counts_df = with_prefix_counts(create_corpus(spark, docs), path)
    totals = counts_df.select("doc_id", token_counts.total_tokens()).collect()
    assert sort_rows(totals) == sort_rows(
        (doc_id, count(text)) for doc_id, text in docs
    )
    assert with_prefix_counts(create_corpus(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        with_prefix_counts(
            create_corpus(spark, []), tokenizer_file("word_bpe_49k.json")
        )


def test_sample_corpus(spark, sample_dir, sample_docs, count):
    text_by_id = dict(sample_docs)
    rows = plans.document_tokens(spark, sample_dir).collect()
    assert len(rows) == len(text_by_id)
    for doc_id, n_bytes, n_tokens, over_limit, prefix_length in rows:
        text = text_by_id[doc_id]
        assert (n_bytes, n_tokens, over_limit) == (
            len(text.encode()),
            count(text),
            n_tokens > 1024,
        )
        assert count(text[:prefix_length]) <= 1024
        assert prefix_length == len(text) or count(text[: prefix_length + 1]) > 1024
