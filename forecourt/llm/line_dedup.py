"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within k word edits if and only if they share a suitable deletion variant. Variants
are hashed and equi-joined, so unrelated lines are never compared. Only built-in Spark expressions
are used.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.corpus import (
    document_key,
    shuffle_hash_join,
    let,
    single_spaced,
    store,
    sanitize_text,
)
from forecourt.llm.groups import SkewAwareGroups, group_size
from forecourt.operators.ordering import first_per_group
from forecourt.sources.scratch import release

# A segment's position in its line, encoded in the two lowest bits of its hash.
_HEAD, _MIDDLE, _TAIL = range(3)


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_words: int = 8
) -> DataFrame:
    """Remove each line that is within `max_edits` of an earlier line in the corpus.

    An edit inserts, deletes or substitutes one word; whitespace differences are ignored. Lines with
    fewer than `min_words` words must match exactly, and blank lines are always kept. Lines are
    ordered by document id, then by line number. Matching runs against the original input, so a
    removed line still causes its own near duplicates to be removed.

    Returns one row per input row: `doc_id`, the remaining `text` (empty for null), `n_lines` before
    removal, `n_removed`, and zero-based `removed_lines`. Rows with the same id and text count as
    one document and get the same result. A line of n words has about (2n)^max_edits variants.
    """
    if not 0 <= max_edits < min_words:
        raise ValueError("max_edits must be at least 0 and less than min_words")
    corpus = docs.select(document_key(), sanitize_text().alias("text"))
    occurrences = store(_hash_lines(corpus, max_edits, min_words))
    distinct_lines = store(
        occurrences.groupBy("digest").agg(
            F.min("place").alias("first"),
            group_size(),
            F.any_value("segments").alias("segments"),
        )
    )
    duplicate_groups = SkewAwareGroups(
        distinct_lines.filter("group_size > 1").drop("segments"), "digest"
    )
    duplicates = (
        duplicate_groups.attach(occurrences.drop("segments"))
        .filter("place != first")
        .select("place")
    )
    if max_edits:
        candidates = _candidate_lines(corpus, distinct_lines, max_edits, min_words)
        duplicates = duplicates.union(_find_near_duplicate_lines(candidates, max_edits))
    removals = store(
        duplicates.groupBy("place.doc").agg(
            F.sort_array(F.collect_set("place.number")).alias("gone")
        )
    )
    release(occurrences, distinct_lines, duplicate_groups.table)

    removed_indices = F.coalesce("gone", F.array().cast("array<int>"))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), removed_indices
    )
    retained_lines = F.transform(retained_indices, lambda index: F.get("lines", index))
    joined = shuffle_hash_join(corpus, removals, "doc", "left")
    return joined.withColumn("lines", F.split("text", "\n")).select(
        "doc.doc_id",
        F.array_join(retained_lines, "\n").alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(removed_indices).cast("long").alias("n_removed"),
        removed_indices.alias("removed_lines"),
    )


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two arrays is at most `max_edits`."""
    if not max_edits:
        return left == right

    def matches_after_edit(mismatch_pos: Column) -> Column:
        def suffix(items: Column, skip: int) -> Column:
            return F.slice(items, mismatch_pos + skip, F.size(items))

        branches = [
            within_edit_distance(
                suffix(left, left_skip), suffix(right, right_skip), max_edits - 1
            )
            for left_skip, right_skip in ((1, 1), (1, 0), (0, 1))
        ]
        return F.when(mismatch_pos == 0, True).otherwise(reduce(or_, branches))

    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return let(F.array_position(matches, False).cast("int"), matches_after_edit)


def _hash_lines(corpus: DataFrame, max_edits: int, min_words: int) -> DataFrame:
    """Represent each non-blank line by its location and hashes, to avoid shuffling text."""
    lines = (
        corpus.select(
            "doc", F.posexplode(F.transform(F.split("text", "\n"), single_spaced))
        )
        .filter("col != ''")
        .withColumn(
            "size", F.expr("octet_length(col) - octet_length(replace(col, ' ')) + 1")
        )
    )
    line, size = F.col("col"), F.col("size")
    return lines.select(
        F.struct("doc", F.col("pos").alias("number")).alias("place"),
        F.struct(F.xxhash64(line).alias("high"), F.hash(line).alias("low")).alias(
            "digest"
        ),
        F.when(
            size >= min_words, _segment_hashes(line, size, max_edits, min_words)
        ).alias("segments"),
    )


def _segment_hashes(
    line: Column, size: Column, max_edits: int, min_words: int
) -> Column:
    """Return segment hashes as blocking keys: any two lines within `max_edits` share at least one.

    Of `max_edits + 1` disjoint segments, at least one is unedited. The first and last are anchored
    to the ends of the line; middle segments can shift by one word per edit. The shorter line of a
    pair determines the width, so hashes are generated for every possible length of a matching line.
    """

    def take_words(text: Column, count: Column) -> Column:
        return F.call_function("substring_index", text, F.lit(" "), count)

    hashes = []
    for length_diff in range(max_edits + 1):
        width = _segment_width(size - length_diff, max_edits, min_words)
        segments = [
            (_HEAD, take_words(line, width)),
            (_TAIL, take_words(line, -width)),
        ] + [
            (_MIDDLE, take_words(take_words(line, width * (index + 1) + shift), -width))
            for index in range(1, max_edits)
            for shift in range(-max_edits, max_edits + 1)
        ]
        hashes += [F.shiftleft(F.xxhash64(words), 2) + side for side, words in segments]
    return F.array_distinct(F.array(*hashes))


def _segment_width(size: Column, max_edits: int, min_words: int) -> Column:
    return (F.greatest(size, F.lit(min_words)) / (max_edits + 1)).cast("int")


def _candidate_lines(
    corpus: DataFrame, distinct_lines: DataFrame, max_edits: int, min_words: int
) -> DataFrame:
    """Materialize the distinct lines that share a segment; only these can be near duplicates.

    Each row has the line's first `place`, its `words`, and a `line` id that increases with `place`.
    If a line shares only its head or only its tail, that must be the unedited segment, which limits
    edits to the word positions in [`edits_from`, `edits_before`).
    """
    segments = distinct_lines.select("first", F.explode("segments").alias("segment"))
    segment_counts = segments.groupBy("segment").agg(group_size())
    shared_segments = SkewAwareGroups(
        segment_counts.filter("group_size > 1"), "segment"
    )
    side = F.col("segment").bitwiseAND(3)
    locations = (
        shared_segments.attach(segments, "semi")
        .groupBy("first.doc", "first.number")
        .agg(F.when(F.min(side) == F.max(side), F.min(side)).alias("only_side"))
    )
    indexed = store(
        locations.orderBy("doc", "number").withColumn(
            "line", F.monotonically_increasing_id()
        )
    )
    line_refs = F.collect_list(F.struct("number", "line", "only_side")).alias("wanted")
    candidate_texts = (
        shuffle_hash_join(corpus, indexed.groupBy("doc").agg(line_refs), "doc")
        .withColumn("lines", F.split("text", "\n"))
        .select("doc", "lines", F.inline("wanted"))
        .withColumn("text", F.get("lines", F.col("number")))
    )
    size = F.size("words")
    only_side = F.col("only_side")
    unedited_width = _segment_width(size - max_edits, max_edits, min_words)
    candidates = store(
        first_per_group(
            candidate_texts, ["line"], ["line"]
        )  # Duplicate input rows repeat lines.
        .withColumn("words", F.split(single_spaced("text"), " "))
        .select(
            "line",
            F.struct("doc", "number").alias("place"),
            "words",
            F.when(only_side == _HEAD, unedited_width).otherwise(0).alias("edits_from"),
            F.when(only_side == _TAIL, size - unedited_width)
            .otherwise(size)
            .alias("edits_before"),
        )
    )
    release(shared_segments.table, indexed)
    return candidates


def _deletion_variants(lines: DataFrame, max_edits: int) -> DataFrame:
    """Generate a `variant` hash for every way to delete up to `max_edits` words from each line.

    A deletion either leaves a placeholder (`hole`), which matches a substitution in another line,
    or closes the `gap` by shifting later words left. `deleted` counts both kinds and `closed` only
    the second. The hash is an XOR over (position, word) hashes, so one cumulative XOR over the line
    gives the hash delta of every deletion.
    """
    words = (
        lines.withColumn(
            "closed", F.explode(F.sequence(F.lit(0), F.lit(max_edits - 1)))
        )
        .repartition("line", "closed")
        .select("*", F.posexplode("words").alias("at", "word"))
    )
    position = F.col("at") - F.col("closed")
    word_hash = F.xxhash64(position, "word")
    shifted_hash = F.xxhash64(position - 1, "word")
    suffix_window = (
        Window.partitionBy("line", "closed")
        .orderBy(F.desc("at"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    deletions = words.select(
        "line",
        "closed",
        "at",
        F.expr("at >= edits_from AND at < edits_before AS editable"),
        word_hash.bitwiseXOR(F.xxhash64(position)).alias("hole"),
        F.bit_xor(word_hash.bitwiseXOR(shifted_hash))
        .over(suffix_window)
        .bitwiseXOR(shifted_hash)
        .alias("gap"),
    )
    word_hashes = F.transform("words", lambda word, index: F.xxhash64(index, word))
    line_hash = F.aggregate(
        word_hashes, F.lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    levels = [
        lines.select("line", line_hash.alias("variant")).withColumns(
            {"deleted": F.lit(0), "closed": F.lit(0), "last": F.lit(-1)}
        )
    ]
    for n_deleted in range(1, max_edits + 1):
        hash_delta = F.when(F.col("closes") == 1, F.col("gap")).otherwise(F.col("hole"))
        levels.append(
            levels[-1]
            .join(deletions.hint("merge"), ["line", "closed"])
            .filter("editable AND at > last")
            .withColumn("closes", F.explode(F.array(F.lit(0), F.lit(1))))
            .select(
                "line",
                F.col("variant").bitwiseXOR(hash_delta).alias("variant"),
                F.lit(n_deleted).alias("deleted"),
                (F.col("closed") + F.col("closes")).alias("closed"),
                F.col("at").alias("last"),
            )
        )
    return reduce(DataFrame.unionByName, levels).drop("last")


def _find_near_duplicate_lines(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the `place` of each candidate line that is within `max_edits` of an earlier one.

    The distance between two lines sharing a variant is its placeholder count plus the gaps closed
    in each line. Each variant therefore only tracks its earliest line per number of closed gaps,
    and a line is compared with one other line per variant, regardless of how many share it.
    """
    variants = store(_deletion_variants(candidates, max_edits))
    min_line_ids = [
        F.min(F.when(F.col("closed") <= n, F.col("line"))) for n in range(max_edits + 1)
    ]
    is_shared = F.min("line") < F.max("line")
    by_variant = variants.groupBy("variant").agg(
        F.array(*min_line_ids).alias("firsts"), is_shared.alias("shared"), group_size()
    )
    shared_variants = SkewAwareGroups(by_variant.filter("shared"), "variant")
    pairs = store(
        shared_variants.attach(variants)
        .select("line", F.get("firsts", max_edits - F.col("deleted")).alias("partner"))
        .filter("partner < line")
        .distinct()
    )
    release(variants, shared_variants.table)
    words = candidates.selectExpr("line AS partner", "words AS partner_words")
    earlier_lines = shuffle_hash_join(
        words, pairs.groupBy("partner").agg(group_size()), "partner"
    )
    return (
        SkewAwareGroups(earlier_lines, "partner")
        .attach(pairs.join(candidates.select("line", "place", "words"), "line"))
        .filter(within_edit_distance(F.col("words"), F.col("partner_words"), max_edits))
        .select("place")
    )
