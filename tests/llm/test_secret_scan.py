import hashlib
import random
import re
import string

import pytest

from forecourt.llm import plans
from forecourt.llm.secret_scan import redact_secrets, with_secrets
from tests.llm.corpora import sort_rows, create_corpus, make_edge_case_docs

# All credentials in this file are fake test data.
RANDOM_KEY = "q7Zp2XvK9wLb4TnR8cYh3JmD6fGs"
ACCESS_KEY = "AKIA" + "TEST" * 4


@pytest.fixture(scope="module")
def scanner():
    return plans.secret_scanner()


def pattern_spans(text):
    assignment_pattern = (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    )
    patterns = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    matches = [
        (match.start(), priority, f"{kind}:{match.start()}:{match.end()}")
        for priority, (kind, pattern, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("😀 PassWord = 'hunter22'", [("assign", 2, 22)]),
        ('"api_key":"abcdef" apikey=abcde', [("assign", 1, 17)]),
        ("secret=token: abcdefgh", []),
        ("to\N{KELVIN SIGN}en=abcdefgh", []),
        (f"{ACCESS_KEY} {ACCESS_KEY[:-1]}", [("access", 0, 20)]),
        (f"{'a1' * 12} {'a' * 23}", [("hex", 0, 24)]),
        (f"token={'0f' * 12}", [("assign", 0, 30), ("hex", 6, 30)]),
        (f"Bearer {RANDOM_KEY}==.", [("random", 7, 37)]),
        (f"secret: {RANDOM_KEY}", [("assign", 0, 36)]),
    ],
)
def test_scanner_returns_expected_spans(scanner, text, spans):
    assert scanner.spans(text) == spans


@pytest.mark.parametrize(
    "text",
    [
        "3f2b8c1e-9a4d-4e7b-b6c5-0d1f2a3b4c5d",
        hashlib.sha1().hexdigest().upper(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean",
        "x86_64-pc-linux-gnu/lib64/ld-2",
        "Donaudampfschifffahrtsgesellschaft",
        "https://example.com/2024/06/01/how-to-buy-a-used-car",
    ],
)
def test_ignores_digests_identifiers_and_long_words(scanner, text):
    assert scanner.spans(text) == []


def test_detects_random_keys_with_high_recall(scanner):
    rng = random.Random(1)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(1000)]
    assert sum(bool(scanner.spans(f"use {key} here")) for key in keys) >= 980


def test_redacts_only_detected_secrets(spark, scanner):
    docs_with_secrets = [
        (1, f"a token={'0f' * 12} b {RANDOM_KEY} c"),
        (2, ACCESS_KEY * 20_000),
    ]
    corpus_df = create_corpus(spark, [*docs_with_secrets, *make_edge_case_docs()])
    counts = (
        with_secrets(corpus_df, scanner).selectExpr("doc_id", "size(secrets)").collect()
    )
    assert sort_rows(counts) == sort_rows(
        [(1, 3), (2, 1), *[(doc_id, 0) for doc_id, _ in make_edge_case_docs()]]
    )
    redacted_df = redact_secrets(corpus_df, scanner)
    assert redacted_df.dtypes == corpus_df.dtypes
    expected = [
        (1, "a [REDACTED] b [REDACTED] c"),
        (2, "[REDACTED]"),
        *make_edge_case_docs(),
    ]
    assert sort_rows(redacted_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_corpus(spark, scanner):
    assert with_secrets(create_corpus(spark, []), scanner).collect() == []


def test_sample_corpus(spark, sample_dir, sample_docs):
    text_by_id = dict(sample_docs)
    rows = plans.secret_findings(spark, sample_dir).collect()
    assert len(rows) == len(text_by_id) and any(row.n_assign for row in rows)
    for row in rows:
        spans = pattern_spans(text_by_id[row.doc_id])
        kinds = [span.partition(":")[0] for span in spans]
        assert row[1:4] == tuple(map(kinds.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))
    assert sum("random" in row.spans for row in rows) <= len(rows) / 100
