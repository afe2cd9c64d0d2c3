"""Substring deduplication using the nonbranching paths of the corpus's De Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1, so a document is a
walk and a duplicate passage is a path shared by several walks.

1. Use minimizers to filter out most edges that occur only once, so they are never shuffled.
2. Group the remaining edges to find the junctions, where walks merge or diverge.
3. Join the junctions back to their occurrences to split each walk into maximal nonbranching paths.
   This compacts paths of any length in one pass, including cycles (Minkin, Pham and Medvedev,
   "TwoPaCo", 2017).
4. Read each path from its source offsets and compare paths by a cryptographic digest of their
   words, so a hash collision in the graph cannot cause text to be removed.
"""

import hashlib
from collections.abc import Iterable, Sequence
from functools import cache, partial

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import document_key, shuffle_hash_join, store, sanitize_text
from forecourt.llm.groups import SkewAwareGroups, group_size
from forecourt.llm.tasks import flat_map_rows, word_bounds
from forecourt.sources.scratch import release

# Words of up to 16 bytes are hashed as two 64-bit halves. Mask i keeps a half's first i bytes.
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 20, minimizer_words: int = 8
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or starts at a lower offset
    in the same document. Words must match exactly, and windows are evaluated on the original input.
    `minimizer_words` only affects performance: shorter minimizers are fewer, but match more often
    by chance.

    Returns one row per input row: `doc_id`, the remaining `text` with whitespace preserved (empty
    for null), `n_words` before removal, `n_removed`, and the removed `spans` as zero-based word
    offsets with exclusive `end`. Rows with the same id and text are treated as one document and get
    the same result.
    """
    if window_words < 1 or minimizer_words < 1:
        raise ValueError("window_words and minimizer_words must be positive")
    corpus = docs.select(document_key(), sanitize_text().cast("binary").alias("text"))
    candidates = _candidate_documents(
        corpus, window_words, min(minimizer_words, window_words)
    )
    paths = _compacted_paths(
        candidates, window_words, min(minimizer_words, window_words)
    )
    release(candidates)

    location = F.struct("doc", "start")
    hashed_paths = paths.filter("digest IS NOT NULL")
    by_digest = hashed_paths.groupBy("digest").agg(
        F.min(location).alias("first"), group_size()
    )
    first_occurrences = SkewAwareGroups(by_digest.filter("group_size > 1"), "digest")
    duplicates = first_occurrences.attach(hashed_paths).filter(
        location != F.col("first")
    )
    duplicates = duplicates.select(paths.columns).union(paths.filter("digest IS NULL"))
    duplicate_spans = store(
        duplicates.groupBy("doc").agg(
            F.collect_set(F.array("start", "end")).alias("spans")
        )
    )
    release(paths, first_occurrences.table)

    deduplicated = flat_map_rows(
        shuffle_hash_join(corpus, duplicate_spans, "doc", "left"),
        "doc",
        _remove_spans,
        "text string, n_words long, n_removed long, spans array<struct<start: long, end: long>>",
    )
    return deduplicated.select("doc.doc_id", "text", "n_words", "n_removed", "spans")


def _candidate_documents(corpus: DataFrame, k: int, m: int) -> DataFrame:
    """Materialize the documents containing repeated minimizers, with their positions as `anchors`.

    Identical windows select the same minimizer, so every window that occurs at two locations
    contains an anchor. Exact copies of a text cannot diverge, so they count as one location, and
    only their first window is anchored to ensure their paths are compared.
    """
    keyed_corpus = corpus.withColumn("owner", F.col("doc.text_hash"))
    minimizer_fn = partial(_minimizers, k=k, m=m)
    minimizers = store(
        flat_map_rows(
            keyed_corpus.drop("doc"), "owner", minimizer_fn, "at int, minimizer long"
        )
    )
    location = F.col("owner").bitwiseXOR(F.col("at"))
    is_anchor = (F.min(location) != F.max(location)) | (
        F.count_if(F.col("at") <= k - m) > 1
    )
    by_minimizer = minimizers.groupBy("minimizer").agg(
        is_anchor.alias("anchor"), group_size()
    )
    repeated_minimizers = SkewAwareGroups(by_minimizer.filter("anchor"), "minimizer")
    positions = F.sort_array(F.collect_set("at"))
    num_copies = (F.count("*") / F.size(positions)).cast(
        "long"
    )  # One row per copy and anchor.
    by_text = (
        repeated_minimizers.attach(minimizers, "semi")
        .groupBy("owner")
        .agg(positions.alias("anchors"), num_copies.alias("group_size"))
    )
    anchors = SkewAwareGroups(by_text, "owner")
    release(minimizers, repeated_minimizers.table)
    walk_id = F.monotonically_increasing_id().alias("walk")
    candidates = store(
        anchors.attach(keyed_corpus).select(walk_id, "doc", "text", "anchors")
    )
    release(anchors.table)
    return candidates


def _compacted_paths(candidates: DataFrame, k: int, m: int) -> DataFrame:
    """Materialize the nonbranching paths of each walk as `doc`, `start`, `end` and `digest`."""
    edges = flat_map_rows(
        candidates.drop("doc"),
        "walk",
        partial(_anchored_edges, k=k, m=m),
        "at int, edge long, before int, after int",
    )
    by_edge = edges.groupBy("edge").agg(
        (F.min("before") != F.max("before")).alias("merges"),
        (F.min("after") != F.max("after")).alias("parts"),
        group_size(),
    )
    junctions = SkewAwareGroups(by_edge.filter("merges OR parts"), "edge")
    path_starts = F.collect_list(F.when(F.col("merges"), F.col("at")))
    path_ends = F.collect_list(F.when(F.col("parts"), F.col("at") + 1))
    cuts = (
        junctions.attach(edges.drop("before", "after"))
        .groupBy("walk")
        .agg(F.concat(path_starts, path_ends).alias("cuts"))
    )
    walks = shuffle_hash_join(candidates, cuts, "walk", "left").select(
        "doc", "text", "cuts"
    )
    paths = store(
        flat_map_rows(
            walks,
            "doc",
            partial(_split_into_paths, k=k),
            "start int, end int, digest binary",
        )
    )
    release(junctions.table)
    return paths


def _word_hashes(text: bytes) -> np.ndarray:
    starts, ends = word_bounds(text)
    lengths = ends - starts
    uint64_view = np.ndarray(len(text) + 8, "<u8", text + bytes(16), strides=1)
    hashes = lengths.astype(np.uint64) * _hash_weights(1)
    for offset in (0, 8):
        hashes += uint64_view[starts + offset] & _BYTE_PREFIX_MASKS.take(
            lengths - offset, mode="clip"
        )
        hashes = (hashes ^ hashes >> 32) * _hash_weights(1)
        hashes ^= hashes >> 29
    is_long = lengths > 16
    slices = map(slice, starts[is_long].tolist(), ends[is_long].tolist())
    hashes[is_long] = np.fromiter(
        (xxhash.xxh3_64_intdigest(text[s]) for s in slices), np.uint64
    )
    return hashes


@cache
def _hash_weights(width: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(width)], np.uint64
    )


def _window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` word hashes."""
    if len(word_hashes) < width:
        return np.empty(0, np.int64)
    return np.correlate(word_hashes, _hash_weights(width)).view(np.int64)


def _minimizers(text: bytes, k: int, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each `m`-gram that has the smallest hash in some window."""
    ngram_hashes = _window_hashes(_word_hashes(text), m)
    if len(ngram_hashes) <= k - m:
        return ngram_hashes[:0], ngram_hashes[:0]
    min_offsets = sliding_window_view(ngram_hashes, k - m + 1).argmin(axis=1)
    positions = np.flatnonzero(np.bincount(min_offsets + np.arange(len(min_offsets))))
    return positions, ngram_hashes[positions]


def _anchored_edges(
    text: bytes, anchors: np.ndarray, k: int, m: int
) -> tuple[np.ndarray, ...]:
    """Return the position, hash and adjacent word hashes of each window containing an anchor."""
    word_hashes = _word_hashes(text)
    edge_hashes = _window_hashes(word_hashes, k)
    anchor_cumsum = np.cumsum(np.bincount(anchors + 1, minlength=len(word_hashes) + 1))
    positions = (
        anchor_cumsum[k - m + 1 :][: len(edge_hashes)]
        > anchor_cumsum[: len(edge_hashes)]
    ).nonzero()[0]
    neighbours = np.concatenate([[0], word_hashes.astype(np.int32), [0]])
    return (
        positions,
        edge_hashes[positions],
        neighbours[positions],
        neighbours[positions + k + 1],
    )


def _split_into_paths(
    text: bytes, cuts: np.ndarray | None, k: int
) -> tuple[np.ndarray, ...]:
    """Split a walk before each edge in `cuts`, and return each path's start, end and digest.

    Paths already seen in this walk are known duplicates, so they are merged and get a null digest.
    """
    normalized = b" ".join(text.split())
    starts, ends = word_bounds(normalized)
    bounds = np.unique(
        [0, max(len(starts) - k + 1, 0), *([] if cuts is None else cuts.tolist())]
    )
    path_starts = bounds[:-1]
    path_ends = bounds[1:] + k - 1
    byte_slices = map(slice, starts[path_starts].tolist(), ends[path_ends - 1].tolist())
    first_spans, duplicate_spans = {}, []
    for byte_slice, span in zip(
        byte_slices, zip(path_starts.tolist(), path_ends.tolist())
    ):
        if first_spans.setdefault(normalized[byte_slice], span) != span:
            duplicate_spans.append(span)
    spans = np.array(
        [*first_spans.values(), *_merge_spans(duplicate_spans)], np.int32
    ).reshape(-1, 2)
    digests = [
        hashlib.blake2b(passage, digest_size=16).digest() for passage in first_spans
    ]
    return *spans.T, np.array(digests + [None] * (len(spans) - len(digests)), object)


def _merge_spans(spans: Iterable[Sequence[int]]) -> list[tuple[int, int]]:
    """Sort spans and merge those that overlap or are adjacent."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: np.ndarray | None) -> list[np.ndarray]:
    """Remove word spans and return one row: text, original word count, removed count and spans."""
    merged = [] if spans is None else _merge_spans(span.tolist() for span in spans)
    offsets = np.append(word_bounds(text)[0], len(text))
    bounds = [
        0,
        *(offsets[word_index] for span in merged for word_index in span),
        len(text),
    ]
    remaining = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    row = remaining, len(offsets) - 1, sum(end - start for start, end in merged), merged
    return [np.fromiter([value], object) for value in row]
