"""Match free-text listing titles to car catalog entries."""

from collections.abc import Sequence
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.titles import car_name, extract_car_name

_SEPARATORS = r"[, \t\r\n\xA0]+"

# Text limited to these Latin and Cyrillic ranges is already NFC-normalized.
_MAY_BE_DECOMPOSED = r"[^\x00-\x{02FF}\x{0400}-\x{0482}]"


def _normalize_nfc(text: Column) -> Column:
    """Normalize text to Unicode NFC with a pandas UDF, since Spark has no built-in for it."""

    @F.pandas_udf("string")
    def to_nfc(texts: pd.Series) -> pd.Series:
        return texts.astype("string").str.normalize("NFC")

    return to_nfc(text)


def _normalize_words(text: Column) -> Column:
    """Lowercase text, collapse separators to single spaces, trim, and append a trailing space."""
    return F.concat(
        F.trim(F.regexp_replace(F.lower(text), _SEPARATORS, " ")), F.lit(" ")
    )


def match_titles(
    listings: DataFrame, catalog: DataFrame, keep: Sequence[str] = ("id",)
) -> DataFrame:
    """Return each listing's `keep` columns and its title's longest prefix match in the catalog.

    This handles multi-word names that splitting on whitespace gets wrong. Entries are grouped by
    first word, so each listing joins to at most one catalog row and needs no shuffle. Only titles
    that may need NFC normalization go through the Python UDF.
    """
    first_word = F.substring_index("words", " ", 1).alias("first_word")
    name = _normalize_nfc(F.concat_ws(" ", "brand", "model"))
    sortable_entry = F.struct(
        -F.char_length("words"), "model_id", "brand", "model", "words"
    )
    candidates = (
        catalog.withColumn("words", _normalize_words(name))
        .groupBy(first_word)
        .agg(F.sort_array(F.collect_list(sortable_entry)).alias("entries"))
    )
    title = F.col("title")
    may_need_nfc = title.rlike(_MAY_BE_DECOMPOSED).eqNullSafe(True)
    already_nfc = listings.where(~may_need_nfc).select(
        *keep, _normalize_words(title).alias("words")
    )
    normalized = listings.where(may_need_nfc).select(
        *keep, _normalize_words(_normalize_nfc(title))
    )
    titles = already_nfc.union(normalized).select("*", first_word)
    match = F.expr(
        "get(filter(entries, entry -> startswith(words, entry.words)), 0) AS match"
    )
    matched = titles.join(candidates, "first_word", "left").select(*keep, match)
    return matched.select(*keep, "match.model_id", "match.brand", "match.model")


def suggest_models(
    listings: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unknown car name to its nearest catalog entry within `max_edits`, if any.

    Each catalog name is split into `max_edits` + 1 parts. By the pigeonhole principle, one part is
    unedited and shifted by at most `max_edits` positions, so an equi-join on the parts finds every
    candidate.
    """
    entries = catalog.select(
        "model_id", car_name(F.col("brand"), F.col("model")).alias("name")
    )
    names = listings.groupBy(
        F.trim(extract_car_name(F.col("title"))).alias("car_name")
    ).agg(F.count("*").alias("listings_count"))
    names = names.where("car_name != ''")

    index = _explode_name_parts(entries, "name", max_edits, moves=[(0, 0)])
    # Edits before a part shift it; the remaining edits cover the rest of the length difference.
    moves = [
        (length_delta, shift)
        for length_delta, shift in product(range(-max_edits, max_edits + 1), repeat=2)
        if abs(shift) + abs(length_delta - shift) <= max_edits
    ]
    probes = _explode_name_parts(names, "car_name", max_edits, moves)
    candidates = probes.join(index, ["size", "part", "text"], "left").withColumn(
        "edit_distance", F.levenshtein("car_name", "name", max_edits)
    )
    nearest = candidates.groupBy("car_name", "listings_count").agg(
        F.expr(
            "min(IF(edit_distance >= 0, struct(edit_distance, model_id), NULL)) AS nearest"
        )
    )
    return nearest.where("nearest IS NULL OR nearest.edit_distance > 0").select(
        "car_name", "listings_count", "nearest.model_id", "nearest.edit_distance"
    )


def _explode_name_parts(
    names: DataFrame, column: str, max_edits: int, moves: Sequence[tuple[int, int]]
) -> DataFrame:
    """Explode each name into one (`size`, `part`, `text`) join key per move and part.

    A move is a (length delta, part shift) pair, in characters. `size` is the name's length before
    the edits, and `text` is the substring at the part's shifted position.
    """
    length_delta = F.col("move")[0]
    shift = F.col("move")[1]
    start, stop = (
        F.floor(F.col("size") * (F.col("part") + i) / (max_edits + 1)) for i in (0, 1)
    )
    return (
        names.withColumn("move", F.explode(F.lit([list(move) for move in moves])))
        .withColumn("size", F.char_length(column) - length_delta)
        .withColumn("part", F.explode(F.lit(list(range(max_edits + 1)))))
        .withColumn("text", F.substr(column, start + shift + 1, stop - start))
        .drop("move")
    )
