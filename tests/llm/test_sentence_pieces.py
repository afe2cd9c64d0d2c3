import random
import struct
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from forecourt.llm import plans, sentence_pieces
from forecourt.llm.corpus import tokenizer_file
from forecourt.llm.sentence_pieces import (
    decode_pieces,
    piece_scores,
    with_segmentations,
)
from tests.llm.corpora import create_corpus, make_edge_case_docs

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "a",
    "I",
    "the",
    "in",
    "form",
    "ation",
    "é",
    "ß",
    "1",
    ".",
    "梦",
    "🛻",
]


@pytest.fixture(scope="module")
def model():
    return tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def build_unigram_model(with_bytes: bool) -> bytes:
    """Return a serialized unigram model protobuf with synthetic pieces and scores."""
    normal_type = 1
    unknown_type = 2
    control_type = 3
    byte_type = 6

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, piece_type: int, score: float = 0) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    words = ["▁information", "▁the", "▁a.", "▁form", "é"]
    rng = random.Random(1)
    substrings = {
        word[i:j] for word in words for i, j in combinations(range(len(word) + 1), 2)
    }
    fields = [
        encode_piece("<unk>", unknown_type),
        encode_piece("<s>", control_type),
        encode_piece("</s>", control_type),
    ]
    fields += [
        encode_piece(text, normal_type, rng.uniform(-9, -2))
        for text in sorted(substrings)
    ]
    if with_bytes:
        byte_fallback = encode_field(2, b"\x98\x02\x01")
        fields += [
            *(encode_piece(f"<0x{value:02X}>", byte_type) for value in range(256)),
            byte_fallback,
        ]
    return b"".join(fields)


def enumerate_segmentations(processor, normalized_text):
    if not normalized_text:
        yield []
    elif processor.is_unknown(processor.piece_to_id(normalized_text[0])):
        byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>")
            for byte in normalized_text[0].encode()
        ]
        yield from (
            byte_ids + rest
            for rest in enumerate_segmentations(processor, normalized_text[1:])
        )
    for end in range(1, len(normalized_text) + 1):
        if not processor.is_unknown(
            piece_id := processor.piece_to_id(normalized_text[:end])
        ):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(processor, normalized_text[end:])
            )


@pytest.mark.parametrize("n_best", [1, 3, 25])
def test_n_best_matches_brute_force(spark, model, library, n_best):
    rng = random.Random(n_best)
    scores = piece_scores(library)
    docs = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 7))) for n in range(200)]
    for row in with_segmentations(create_corpus(spark, docs), model, n_best).collect():
        candidates = list(enumerate_segmentations(library, library.normalize(row.text)))
        top_scores = sorted((scores[ids].sum() for ids in candidates), reverse=True)[
            :n_best
        ]
        actual = row.segmentations
        assert [path.score for path in actual] == pytest.approx(top_scores, abs=1e-4)
        assert [scores[path.ids].sum() for path in actual] == pytest.approx(
            top_scores, abs=1e-4
        )
        assert len(
            {tuple(path.ids) for path in actual if path.ids in candidates}
        ) == len(top_scores)


@pytest.mark.parametrize("with_bytes", [True, False])
def test_unigram_n_best_matches_sentencepiece(spark, tmp_path, with_bytes):
    (model_path := tmp_path / "unigram.model").write_bytes(
        build_unigram_model(with_bytes)
    )
    processor = SentencePieceProcessor(model_file=str(model_path))
    rng = random.Random(2)
    docs = [(n, "".join(rng.choices(TEXT_FRAGMENTS, k=n % 12))) for n in range(300)]
    encoded_df = with_segmentations(
        create_corpus(spark, docs), str(model_path), n_best=5
    )
    decoded_col = decode_pieces(F.col("segmentations")[0]["ids"], str(model_path))
    scores = piece_scores(processor)
    for text, actual, decoded_text in encoded_df.select(
        "text", "segmentations", decoded_col
    ).collect():
        assert actual[0].ids == processor.encode(
            text
        ) and decoded_text == processor.decode(actual[0].ids)
        # Ties may be ordered differently, so request extra candidates from SentencePiece.
        candidates = processor.nbest_encode_as_ids(text, 50)
        top_scores = [scores[ids].sum() for ids in candidates[:5]]
        assert [score for score, _, _ in actual] == pytest.approx(top_scores, abs=1e-4)
        assert len({tuple(ids) for _, ids, _ in actual if ids in candidates}) == len(
            top_scores
        )


def test_edge_case_docs_round_trip_with_both_decoders(spark, model, library):
    docs = [*make_edge_case_docs(), (1, "ab" * 10_000), (2, "<s> </s> <unk> <0x41>")]
    encoded_df = with_segmentations(create_corpus(spark, docs), model, 2)
    segmentations_df = encoded_df.select("text", F.inline("segmentations"))
    rows = segmentations_df.withColumn(
        "decoded", decode_pieces(F.col("ids"), model)
    ).collect()
    assert len(rows) == sum(2 if text else 1 for _, text in docs)
    assert all(
        row.decoded == library.decode(row.ids) == (row.text or "") for row in rows
    )
    assert with_segmentations(create_corpus(spark, []), model).collect() == []


def test_decode_handles_null_control_and_invalid_ids(spark, model, library):
    word_id = library.piece_to_id("▁word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    id_sequences = [
        None,
        [],
        [1, word_id, 2],
        [word_id, None, 99_999],
        [invalid_byte_id],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<long>")
    decoded = [
        text for (text,) in ids_df.select(decode_pieces(F.col("ids"), model)).collect()
    ]
    assert decoded == ["", "", "word", "word ⁇  ⁇ ", "\N{REPLACEMENT CHARACTER}"]


def test_word_cache_eviction_does_not_change_results(model, monkeypatch):
    codec = sentence_pieces._Codec(model)
    texts = ["information theory", "theory of forms"]
    expected = repr(codec.encode(texts, 4))
    monkeypatch.setattr(sentence_pieces, "_LEXICON_PIECES", 0)
    assert repr([codec.encode([text], 4)[0] for text in texts]) == expected


def test_sample_corpus(spark, sample_dir, sample_docs, library):
    rows = plans.best_segmentations(spark, sample_dir).drop("ids").collect()
    assert len(rows) == 3 * len(sample_docs) and all(row.round_trip for row in rows)
    n_bpe_pieces = sum(len(library.encode(text)) for _, text in sample_docs)
    n_pieces = sum(row.n_pieces for row in rows if row.rank == 1)
    assert n_pieces == pytest.approx(
        n_bpe_pieces, rel=0.03
    )  # The top-scoring segmentation may not be the shortest.
