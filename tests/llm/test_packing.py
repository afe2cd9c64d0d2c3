import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import packing_plan, plans
from forecourt.llm.corpus import tokenizer_file
from forecourt.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from forecourt.llm.word_encoder import encoder
from tests.llm.corpora import sort_rows, create_corpus, make_edge_case_docs

TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1c'.,!-_<1",
    "'s",
    "'RE",
    "Word",
    "ΟΔΟΣ",
    "İ",
    "ǅ",
    "ß",
    "é",
    "日本",
    "😀",
]
PIECES_SCHEMA = "doc_id long, piece int, length long"


@pytest.fixture(scope="module")
def path():
    return tokenizer_file("word_bpe_49k.json")


def reference_pieces(tokenizer_path, docs, size):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(token_ids), size):
            piece = token_ids[start : start + size]
            yield doc_id, start // size, start, len(piece), piece.tobytes()


def count_sequences(placements, size) -> int:
    """Count sequences, asserting (sequence, offset, length) placements are contiguous and fit."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= size
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizers_library(name):
    rng = random.Random(7)
    tokenizer_path = tokenizer_file(name)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, "<|endoftext|>"], k=n % 12))
        for n in range(3000)
    ]
    texts += [
        "".join(map(chr, rng.choices(range(0x41, 0x540), k=3))) for _ in range(10_000)
    ]
    for text in texts:
        token_ids = np.frombuffer(
            encoder(tokenizer_path)(text.encode()), "<u4"
        ).tolist()
        assert token_ids == tokenizer.encode(text, add_special_tokens=False).ids, text


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=24))
def test_plan_assigns_each_piece_exactly_once(counts):
    placements = [
        (
            run.first_sequence + sequence_index,
            run.offset + piece_index * run.length,
            run.length,
        )
        for run in packing_plan.plan_packing(np.array([0, *counts]))
        for sequence_index in range(run.sequences)
        for piece_index in range(run.per_sequence)
    ]
    assert [
        sum(placement[2] == n + 1 for placement in placements)
        for n in range(len(counts))
    ] == counts
    count_sequences(placements, len(counts))


def test_pattern_packing_uses_fewer_sequences_than_best_fit():
    histogram = np.zeros(101, np.int64)
    histogram[[44, 32, 24]] = 6000

    def count_planned_sequences(runs):
        return max(run.first_sequence + run.sequences for run in runs)

    assert count_planned_sequences(packing_plan.plan_packing(histogram)) == 6000
    assert (
        count_planned_sequences(packing_plan.best_fit_decreasing(histogram.tolist()))
        == 6500
    )


def test_least_squares_recovers_pattern_counts_from_histogram():
    patterns = np.array([[7, 3, 0], [4, 3, 3], [4, 4, 2]])
    pattern_counts = [500, 20, 300]
    histogram = np.bincount(
        np.repeat(patterns, pattern_counts, axis=0).ravel(), minlength=11
    )
    histogram[0] = 0
    assert packing_plan.fit_repeats(patterns, histogram) == pytest.approx(
        pattern_counts, abs=0.5
    )


def test_edge_case_docs_round_trip_through_packing(spark, path):
    docs = [*make_edge_case_docs(), (1, "a " * 63), (2, "a " * 64)]
    packed_df = pack_pieces(
        tokenize_into_pieces(create_corpus(spark, docs), path, 64), 64
    )
    rows = packed_df.collect()
    assert sort_rows(row[:5] for row in rows) == sort_rows(
        reference_pieces(path, docs, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    placements = [(row.sequence_id, row.offset, row.length) for row in rows]
    assert sorted(sequences) == list(range(count_sequences(placements, 64)))
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_packs_equal_length_pieces(spark, many_partitions):
    pieces = spark.range(9000).selectExpr(
        "1L AS doc_id", "0 AS piece", "3L AS length", "7 AS slot"
    )
    placements = (
        pack_pieces(pieces, 10).select("sequence_id", "offset", "length").collect()
    )
    assert count_sequences(placements, 10) == 3000


def test_accepts_empty_corpus_and_rejects_invalid_lengths(spark, path):
    assert (
        pack_pieces(tokenize_into_pieces(create_corpus(spark, []), path)).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 11), (2, 0, None), (3, 0, 5)], PIECES_SCHEMA),
            10,
        )


def test_sample_corpus(spark, path, sample_dir, sample_docs):
    rows = plans.packed_sequences(spark, sample_dir).collect()
    pieces = reference_pieces(path, sample_docs, 2048)
    expected = [(*piece, zlib.crc32(token_ids)) for *piece, token_ids in pieces]
    assert sort_rows(row[:5] for row in rows) == sort_rows(expected)
    num_sequences = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert num_sequences <= sum(row.length for row in rows) / 2048 * 1.005
