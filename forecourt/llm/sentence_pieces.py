"""Compute n-best SentencePiece segmentations of whole texts and decode piece ids back to text.

Pieces do not cross word boundaries, so a text's lattice is a chain of word lattices, and the
forward pass is reused for every occurrence of a word. The n-best paths differ from the best path
only in the n - 1 words with the smallest score margins, so the backward search visits only those.
"""

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from forecourt.llm.corpus import sanitize_text
from forecourt.llm.piece_lattice import Lattice, SuffixTrie
from forecourt.llm.tasks import map_slices

# Log-probabilities are quantized to integer multiples of this step before summing.
SCORE_STEP = 2.0**-20

# Out-of-vocabulary characters map to lone surrogates: 256 for byte fallback, then one for <unk>.
_BYTE_SYMBOL_OFFSET = 0xD800
_UNKNOWN_SYMBOL = chr(_BYTE_SYMBOL_OFFSET + 256)
_UNKNOWN_PENALTY = 10.0

# Each worker resets its word cache once it holds more than this many pieces.
_LEXICON_PIECES = 3_000_000


def with_segmentations(
    docs: DataFrame, model: str, n_best: int = 3, verify: bool = False
) -> DataFrame:
    """Add a `segmentations` column with the `score` and `ids` of the top `n_best`, best first.

    `model` is a SentencePiece model file, and a score is the sum of `piece_scores`. For a BPE model
    the best path may differ from the merge-based encoding, but decodes to the same text. Ties are
    broken deterministically. A short text may have fewer segmentations; a null or empty text has
    one, with no ids. Out-of-vocabulary characters use byte fallback if available; otherwise each
    run of them becomes one <unk>. Rows are encoded independently.

    With `verify`, each result is also decoded, and `round_trip` records whether it equals the text.
    """
    if n_best < 1:
        raise ValueError("n_best must be positive")

    def segment_batch(batch: pa.Array) -> list[list[tuple]]:
        codec = _load_codec(model)
        texts = batch.to_pylist()
        segmentations = codec.encode(texts, n_best)
        id_lists = (
            [ids for paths in segmentations for _, ids in paths] if verify else []
        )
        decoded = iter(codec.decode(pa.array(id_lists, pa.list_(pa.int32()))))
        return [
            [(*path, next(decoded) == text if verify else None) for path in paths]
            for text, paths in zip(texts, segmentations)
        ]

    return_type = "array<struct<score: double, ids: array<int>, round_trip: boolean>>"
    return docs.withColumn(
        "segmentations", map_slices(sanitize_text(), segment_batch, return_type)
    )


def decode_pieces(ids: Column, model: str) -> Column:
    """Decode piece ids to normalized text, converting the U+2581 whitespace marker to a space.

    A null list decodes to an empty string. Null or out-of-range ids decode as the unknown piece,
    control pieces are omitted, and invalid UTF-8 bytes become U+FFFD.
    """
    return map_slices(
        ids, lambda id_lists: _load_codec(model).decode(id_lists), "string"
    )


def piece_scores(processor: SentencePieceProcessor) -> np.ndarray:
    """Return each piece's log-probability, scoring byte pieces and <unk> below all ordinary pieces.

    A unigram model stores log-probabilities directly. A BPE model stores negated integer merge
    ranks, which are converted to probabilities using Zipf's law.
    """
    ids = list(range(len(processor)))
    scores = np.array(processor.get_score(ids))
    ordinary = _ordinary_ids(processor)
    if np.all(scores == np.rint(scores)):
        weights = 1 / (1 + np.minimum(-scores, len(scores)))
        scores = np.log(weights / weights[ordinary].sum())
    return np.where(
        np.isin(ids, ordinary), scores, scores[ordinary].min() - _UNKNOWN_PENALTY
    )


def _ordinary_ids(processor: SentencePieceProcessor) -> list[int]:
    predicates = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    return [
        i
        for i in range(len(processor))
        if not any(predicate(i) for predicate in predicates)
    ]


class _Lexicon:
    """Cache of previously seen words and their forward-pass results, indexed by word id."""

    def __init__(self, trie: SuffixTrie, scores: np.ndarray):
        self.trie, self.piece_scores = trie, scores
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.words: list[str] = []
        self.ids = array("i")
        self.offsets = array("i", [0])
        self.scores, self.margins = array("q"), array("q")

    def number(self, texts: Iterator[list[str]]) -> list[np.ndarray]:
        """Return each text's word ids, running the forward pass on uncached words in one batch."""
        word_ids = [
            np.fromiter(map(self.numbers.__getitem__, words), np.int64)
            for words in texts
        ]
        new_words = list(
            islice(reversed(self.numbers), len(self.numbers) - len(self.words))
        )[::-1]
        lattice = Lattice(new_words, self.trie, self.piece_scores)
        ids, ends = lattice.best_paths()
        self.words += new_words
        self.offsets.extend((ends + len(self.ids)).tolist())
        self.ids.extend(ids.tolist())
        self.scores.extend(lattice.word_scores.tolist())
        self.margins.extend(lattice.margins.tolist())
        return word_ids

    def columns(self) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return the best paths, their scores and their margins over second best, by word id."""
        paths = pa.ListArray.from_arrays(np.asarray(self.offsets), np.asarray(self.ids))
        return paths, np.asarray(self.scores), np.asarray(self.margins)


class _Codec:
    def __init__(self, path: str):
        self.processor = processor = SentencePieceProcessor(model_file=path)
        ids = {
            processor.id_to_piece(n).replace("▁", " "): n
            for n in _ordinary_ids(processor)
        }
        byte_ids = {
            int(processor.id_to_piece(piece_id)[1:-1], 16): piece_id
            for piece_id in filter(processor.is_byte, range(len(processor)))
        }
        surfaces = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in byte_ids.items()}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = pa.array([surfaces.get(i, b"") for i in range(len(processor))])
        self.added_prefix = " " if processor.normalize("a").startswith("▁") else ""

        known_chars = "".join(re.escape(piece) for piece in ids if len(piece) == 1)
        self.unknown = re.compile(f"[^{known_chars}]+")
        self.has_bytes = bool(byte_ids)
        crosses_words = any(" " in piece.lstrip(" ") for piece in ids)
        self.word = re.compile("(?s).+" if crosses_words else " *+[^ ]+| +")
        ids |= {
            chr(_BYTE_SYMBOL_OFFSET + byte): piece_id
            for byte, piece_id in byte_ids.items()
        }
        self.trie = SuffixTrie(ids | {_UNKNOWN_SYMBOL: processor.unk_id()})
        self.scores = np.rint(piece_scores(processor) / SCORE_STEP).astype(np.int64)
        self.lexicon = _Lexicon(self.trie, self.scores)

    def encode(
        self, texts: list[str], n_best: int
    ) -> list[list[tuple[float, np.ndarray]]]:
        """Return each text's top `n_best` segmentations as (score, ids) pairs."""
        if len(self.lexicon.ids) > _LEXICON_PIECES:
            self.lexicon = _Lexicon(self.trie, self.scores)
        rows = self.lexicon.number(map(self._words, texts))
        paths, scores, margins = self.lexicon.columns()
        positions = [
            np.sort(np.argsort(margins[row], kind="stable")[: n_best - 1])
            for row in rows
        ]
        ambiguous_words = [
            self.lexicon.words[n] for row, pos in zip(rows, positions) for n in row[pos]
        ]
        lattice = Lattice(ambiguous_words, self.trie, self.scores)
        word_indices = count()
        results = []
        for row, pos in zip(rows, positions):
            choices = islice(
                lattice.search(list(islice(word_indices, len(pos)))), n_best
            )
            results.append(
                list(
                    _splice_alternatives(
                        paths.take(row), scores[row].sum(), pos, choices
                    )
                )
            )
        return results

    def decode(self, id_lists: pa.ListArray) -> list[str]:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, self.processor.unk_id()
        )
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        )
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(ids)), b""
        )
        texts = (text.decode(errors="replace") for text in text_bytes.to_pylist())
        return [text.removeprefix(self.added_prefix) for text in texts]

    def _words(self, text: str) -> list[str]:
        normalized = self.processor.normalize(text).replace("▁", " ") if text else ""
        return self.word.findall(self.unknown.sub(self._spell_unknown, normalized))

    def _spell_unknown(self, match: re.Match) -> str:
        if not self.has_bytes:
            return _UNKNOWN_SYMBOL
        return "".join(chr(_BYTE_SYMBOL_OFFSET + byte) for byte in match[0].encode())


def _splice_alternatives(
    best_path: pa.ListArray,
    score: int,
    places: np.ndarray,
    choices: Iterator[tuple[int, list]],
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield (score, ids) with each choice spliced into the best path at word positions `places`."""
    ids = best_path.values.to_numpy()
    offsets = best_path.offsets.to_numpy()
    starts = [0, *offsets[places + 1]]
    ends = [*offsets[places], len(ids)]
    fixed_segments = [ids[start:end] for start, end in zip(starts, ends)]
    for loss, replacements in choices:
        parts = [
            fixed_segments[0],
            *chain.from_iterable(zip(replacements, fixed_segments[1:])),
        ]
        yield (score - loss) * SCORE_STEP, np.concatenate(parts, dtype=np.int32)


@lru_cache(maxsize=1)
def _load_codec(path: str) -> _Codec:
    return _Codec(path)
