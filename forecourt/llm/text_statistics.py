"""Per-row text statistics, computed with built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.corpus import WORD_PATTERN, let, sanitize_text, split_words

COUNT_FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Ratios available to rules, as (numerator, denominator) count fields.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
}


def text_counts(text: Column | str = "text") -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null.

    - `n_words` and `word_chars`: words, and their total length in code points.
    - `n_symbols`: characters in `#*$%&|<>`.
    - `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    - `n_upper_case`, `n_digits` and `n_punctuation`: characters in these Unicode categories.
    """

    def compute_counts(parts: Column) -> Column:
        full_text = parts["whole"]
        words = parts["words"]
        lines = parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(full_text, F.lit("[#*$%&|<>]")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
            "n_upper_case": F.regexp_count(full_text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(full_text, F.lit(r"\p{Nd}")),
            "n_punctuation": F.regexp_count(full_text, F.lit(r"\p{P}")),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def split_text(full_text: Column) -> Column:
        lines = F.filter(
            F.split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return F.struct(
            full_text.alias("whole"),
            split_words(full_text).alias("words"),
            lines.alias("lines"),
        )

    return let(let(sanitize_text(text), split_text), compute_counts)


def text_ratios(counts: Column) -> dict[str, Column]:
    """Compute `RATIOS` by name from a `text_counts` struct, giving 0 for a zero denominator."""
    return {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams, sorting first so only adjacent trigrams are compared."""

    def build_trigram(start: Column) -> Column:
        joined = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(joined.alias("words"), start.alias("start"))

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def get_positions(i: Column) -> Column:
            return F.sequence(
                sorted_trigrams[i]["start"], sorted_trigrams[i]["start"] + 2
            )

        duplicate_indices = F.filter(
            F.sequence(F.lit(1), F.size(sorted_trigrams) - 1),
            lambda i: sorted_trigrams[i]["words"] == sorted_trigrams[i - 1]["words"],
        )
        spans = F.transform(
            duplicate_indices,
            lambda i: F.concat(get_positions(i - 1), get_positions(i)),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    return let(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
        ),
        count_covered_words,
    )
