"""Near-duplicate detection using SimHash and multi-index hashing.

Each fingerprint is split into segments, and each segment keys a hash table. Fingerprints within a
small Hamming distance are even closer in at least one segment, so probing a small Hamming ball
around each segment finds every neighbour. Candidates are then verified against the full distance
(Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
"""

from collections.abc import Iterable
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import (
    document_key,
    num_shuffle_partitions,
    store,
    sanitize_text,
)
from forecourt.llm.groups import SkewAwareGroups, group_size
from forecourt.llm.tasks import map_values
from forecourt.operators.graphs import connected_components
from forecourt.operators.ordering import first_per_group
from forecourt.sources.scratch import release

_BITS = 64
_SEED = 42


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text shorter than
    `shingle_words` is a single shingle. Null texts and texts without words have fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint, shingle_words=shingle_words)
    return map_values(sanitize_text(text).cast("binary"), fingerprint_fn, "long")


def find_near_copies(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Cluster documents by linking fingerprints within a Hamming distance of `max_distance`.

    Returns one row per input row, including duplicates: `doc_id`, `fingerprint` and `component_id`,
    the smallest id in the connected component. All texts without words fall in the same cluster.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    return clustered.select(
        "doc.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per `find_near_copies` cluster, choosing the smallest id."""
    duplicates = _cluster_documents(docs, shingle_words, max_distance).filter(
        "doc != first"
    )
    keyed_rows = docs.select(document_key(), F.array(F.struct("*")).alias("rows"))
    # Empty arrays are tombstones that sort first, so one shuffle drops near and exact duplicates.
    with_tombstones = keyed_rows.union(duplicates.select("doc", F.array()))
    return first_per_group(with_tombstones, ["doc"], [F.size("rows")]).select(
        F.inline("rows")
    )


def hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = 2,
    num_segments: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return verified (`left`, `right`) edges that connect all fingerprints within `max_distance`.

    The `fingerprint` values must be distinct. Buckets larger than `max_bucket_size` are excluded
    from the index. A pair is missed only if both fingerprints are in oversized buckets, and
    `_edges_by_midpoint` connects those, so the limit affects performance but never the clusters.
    """
    base_radius, remainder = divmod(max_distance, num_segments)
    bit_ranges = [
        range(*bounds)
        for bounds in pairwise(
            _BITS * i // num_segments for i in range(num_segments + 1)
        )
    ]
    # Pigeonhole principle: a pair that exceeds the radius in every segment exceeds `max_distance`.
    radii = [
        base_radius if segment <= remainder else base_radius - 1
        for segment in range(num_segments)
    ]
    tables = [
        (_bit_mask(bits), _hamming_ball(bits, radius))
        for bits, radius in zip(bit_ranges, radii)
    ]

    index_entries = _with_bucket_keys(
        fingerprints, "right", [(mask, 0) for mask, ball in tables if ball]
    )
    # Each fingerprint explodes into dozens of probes, so use more partitions than the input needs.
    repartitioned = fingerprints.repartition(
        num_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    probes = _with_bucket_keys(
        repartitioned, "left", [(mask, flip) for mask, ball in tables for flip in ball]
    )
    bucket_cols = ["mask", "key"]
    bucket_sizes = index_entries.groupBy(bucket_cols).agg(group_size())
    oversized = SkewAwareGroups(
        bucket_sizes.filter(F.col("group_size") > max_bucket_size), *bucket_cols
    )
    distance = F.bit_count(F.col("left").bitwiseXOR(F.col("right")))
    # Drop probes for hot buckets first: they would skew the join and cannot match anything.
    candidates = probes.join(oversized.hot, bucket_cols, "anti").join(
        oversized.attach(index_entries, "anti"), bucket_cols
    )
    overflow = (
        oversized.attach(index_entries, "semi")
        .selectExpr("right AS fingerprint")
        .distinct()
    )
    pairs = candidates.select("left", "right").union(
        _edges_by_midpoint(store(overflow), max_distance)
    )
    return pairs.filter(distance.between(1, max_distance))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [words[start:] for start in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, _BITS)
    majority = 2 * bits.sum(axis=0, dtype=np.uint32) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _bit_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == _BITS - 1 else 1 << bit for bit in bits)


def _hamming_ball(bits: range, radius: int) -> list[int]:
    """Return every XOR mask that flips at most `radius` of the given bits."""
    return [
        _bit_mask(flipped)
        for size in range(radius + 1)
        for flipped in combinations(bits, size)
    ]


def _with_bucket_keys(
    fingerprints: DataFrame, alias: str, mask_flip_pairs: list[tuple[int, int]]
) -> DataFrame:
    """Emit a row per fingerprint and (mask, flip) pair, keyed by `(fingerprint ^ flip) & mask`."""
    structs_sql = ", ".join(
        f"named_struct('mask', {mask}L, 'flip', {flip}L)"
        for mask, flip in mask_flip_pairs
    )
    exploded = fingerprints.selectExpr("fingerprint", f"inline(array({structs_sql}))")
    return exploded.selectExpr(
        "mask", "(fingerprint ^ flip) & mask AS key", f"fingerprint AS {alias}"
    )


def _edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect nearby fingerprints without an all-pairs comparison, even in dense clusters.

    Two fingerprints are within `max_distance` if and only if their Hamming balls of half that
    radius intersect. Fingerprints whose inner balls share a point are all within range of each
    other, so the smallest can serve as their representative.
    """

    def expand_ball(alias: str, radius: int) -> DataFrame:
        return _with_bucket_keys(
            fingerprints,
            alias,
            [(-1, flip) for flip in _hamming_ball(range(_BITS), radius)],
        )

    inner_radius = max_distance // 2
    representatives = store(
        expand_ball("right", inner_radius)
        .groupBy("key")
        .agg(F.min("right").alias("right"))
    )
    return (
        expand_ball("left", max_distance - inner_radius)
        .join(representatives, "key")
        .select("left", "right")
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc` and `fingerprint`, with its cluster's smallest `doc` as `first`."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive, and max_distance at least 0")
    fingerprints = store(
        docs.select(document_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    fingerprint_counts = store(fingerprints.groupBy("fingerprint").agg(group_size()))
    components = connected_components(
        hamming_edges(fingerprint_counts.select("fingerprint"), max_distance)
    )
    with_roots = fingerprint_counts.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint"
    )
    root_lookup = SkewAwareGroups(with_roots, "fingerprint")
    root = F.coalesce("root", "fingerprint").alias("root")
    members = store(
        root_lookup.attach(fingerprints, "left").select("doc", "fingerprint", root)
    )
    release(fingerprints, fingerprint_counts, root_lookup.table)
    clusters = members.groupBy("root").agg(F.min("doc").alias("first"), group_size())
    canonical_docs = SkewAwareGroups(clusters.filter("group_size > 1"), "root")
    return canonical_docs.attach(members, "left").withColumn(
        "first", F.coalesce("first", "doc")
    )
