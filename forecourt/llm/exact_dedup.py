"""Two-pass exact deduplication that only shuffles candidate duplicates.

The first pass runs 64 bits of each text's digest through a Bloom filter, and adds those that were
probably seen before to a second, much smaller filter. In the second pass, rows not in the small
filter are guaranteed unique and skip the shuffle. The rest are grouped by their full digest, so a
false positive costs one extra shuffled row and never changes the result.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import store, sanitize_text
from forecourt.llm.groups import SkewAwareGroups, group_size
from forecourt.llm.tasks import map_slices
from forecourt.operators.ordering import first_per_group
from forecourt.sources.scratch import materialize_with_metrics, release

MAX_FILTER_BYTES = 256 * 1024 * 1024

# A hash sets four bits of one 64-bit block. Four hashes per block give about 0.5% false positives.
_BITS_PER_HASH = 4
_HASHES_PER_BLOCK = 4
_HASHES_PER_SHARD = 4_000_000


def find_exact_copies(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, treating null as an empty string.

    Returns one row per input row: `doc_id`, `keep_id` (the largest id in the group), `group_size`,
    `kept`, and the lowercased text's SHA-256 as the binary `digest`. Exactly one row per group is
    kept, even if its id is duplicated or null. At most `max_filter_bytes` are broadcast; if the
    duplicates exceed that capacity, more unique rows are shuffled as false positives.
    """
    digests, prefilter = _build_duplicate_prefilter(docs, max_filter_bytes)
    is_candidate = map_slices(F.col("digest"), prefilter, "boolean")
    row_key = F.struct("doc_id", "row")
    unique = digests.filter(~is_candidate).withColumns(
        {"keeper": row_key, "group_size": F.lit(1)}
    )
    candidates = store(digests.filter(is_candidate))
    groups = candidates.groupBy("digest").agg(
        F.max(row_key).alias("keeper"), group_size()
    )
    return unique.unionByName(
        SkewAwareGroups(groups, "digest").attach(candidates)
    ).select(
        "doc_id",
        F.col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keeper.row")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that `find_exact_copies` keeps, unchanged. Unique texts are not shuffled."""
    digests, prefilter = _build_duplicate_prefilter(docs, max_filter_bytes)
    release(digests)
    rows = docs.select(F.struct("*").alias("original"))
    text = sanitize_text("original.text")
    is_candidate = map_slices(text, lambda texts: prefilter(_digests(texts)), "boolean")
    digest = F.sha2(F.translate(text, ascii_uppercase, ascii_lowercase), 256)
    candidates = rows.filter(is_candidate).withColumn("digest", digest)
    sort_keys = [F.desc("original.doc_id"), F.desc("original.text")]
    deduplicated = first_per_group(candidates, ["digest"], sort_keys).drop("digest")
    return rows.filter(~is_candidate).union(deduplicated).select("original.*")


def _digests(texts: pa.Array) -> pa.Array:
    utf8 = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [hashlib.sha256(text.lower()).digest() for text in utf8], pa.binary()
    )


def _build_duplicate_prefilter(
    docs: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, Callable[[pa.Array], np.ndarray]]:
    """Return the materialized digests and a duplicate predicate with no false negatives."""
    sc = docs.sparkSession.sparkContext
    digest = map_slices(sanitize_text(), _digests, "binary").alias("digest")
    row_id = F.monotonically_increasing_id().alias("row")
    digests, metrics = materialize_with_metrics(
        docs.select("doc_id", digest, row_id), rows=F.count("*")
    )
    shards = max(sc.defaultParallelism, math.ceil(metrics["rows"] / _HASHES_PER_SHARD))
    max_blocks = max(1, max_filter_bytes // 8 // shards)
    filters = dict(
        digests.select("digest")
        .mapInArrow(partial(_shard_hashes, shards=shards), "shard long, hashes binary")
        .groupBy("shard")
        .applyInArrow(
            lambda table: _build_shard_filter(table, max_blocks),
            "shard long, blocks binary",
        )
        .collect()
    )
    shard_blocks = [
        np.frombuffer(filters.get(shard, bytes(8)), np.uint64)
        for shard in range(shards)
    ]
    shard_offsets = np.cumsum([0, *map(len, shard_blocks)], dtype=np.uint64)
    broadcast_filter = sc.broadcast((np.concatenate(shard_blocks), shard_offsets))

    def might_be_duplicate(batch: pa.Array) -> np.ndarray:
        blocks, offsets = broadcast_filter.value
        shard, hashes = _split_digests(batch, shards)
        block, bits = _bloom_slots(hashes, offsets[shard + 1] - offsets[shard])
        return blocks[offsets[shard] + block] & bits == bits

    return digests, might_be_duplicate


def _split_digests(digests: pa.Array, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each digest's filter shard and its hash within that shard."""
    digest_words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)
    return (digest_words[:, 0] % shards).astype(np.int64), digest_words[:, 1]


def _bloom_slots(
    hashes: np.ndarray, n_blocks: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter block index and bitmask for each hash."""
    bits = np.zeros_like(hashes)
    for probe in range(_BITS_PER_HASH):
        bits |= np.uint64(1) << ((hashes >> (6 * probe)) & 63)
    return (hashes >> (6 * _BITS_PER_HASH)) % n_blocks, bits


def _shard_hashes(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's hashes by shard, capped at the two copies needed to detect a duplicate."""
    for batch in batches:
        digest_counts = batch["digest"].value_counts()
        copies = np.minimum(digest_counts.field("counts").to_numpy(), 2)
        shard, hashes = (
            np.repeat(a, copies) for a in _split_digests(digest_counts.field(0), shards)
        )
        order = np.argsort(shard)
        shard_ids, offsets = np.unique(shard[order], return_index=True)
        packed = [chunk.tobytes() for chunk in np.split(hashes[order], offsets)[1:]]
        yield pa.record_batch(
            {"shard": shard_ids, "hashes": pa.array(packed, pa.binary())}
        )


def _build_shard_filter(shard_table: pa.Table, max_blocks: int) -> pa.Table:
    """Build one shard's Bloom filter of the hashes that may occur more than once."""
    hashes = np.frombuffer(b"".join(shard_table["hashes"].to_pylist()), "<u8")
    seen_filter = np.zeros(len(hashes) // _HASHES_PER_BLOCK + 1, np.uint64)
    candidate_chunks = []
    for chunk in np.array_split(hashes, 64):
        distinct, counts = np.unique(chunk, return_counts=True)
        block, bits = _bloom_slots(distinct, len(seen_filter))
        candidate_chunks.append(
            distinct[(counts > 1) | (seen_filter[block] & bits == bits)]
        )
        np.bitwise_or.at(seen_filter, block, bits)
    candidates = np.unique(np.concatenate(candidate_chunks))
    duplicate_filter = np.zeros(
        min(len(candidates) // _HASHES_PER_BLOCK + 1, max_blocks), np.uint64
    )
    np.bitwise_or.at(duplicate_filter, *_bloom_slots(candidates, len(duplicate_filter)))
    return pa.table(
        {"shard": shard_table["shard"][:1], "blocks": [duplicate_filter.tobytes()]}
    )
