"""Detect and redact credentials using regex patterns and token efficiency.

A tokenizer's vocabulary consists of frequent substrings, so natural language and code need few
tokens for their length, while a random key splits into tokens of one or two characters.
"""

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.corpus import sanitize_text
from forecourt.llm.tasks import map_values

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

Span = tuple[str, int, int]

# Maps each kind to (regex, capture group, minimum length of that group).
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}

# Allowlist of random-looking strings that are not secret: common digest and identifier formats.
_PUBLIC_ID_PATTERN = re.compile(
    r"""
      (?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})
    | (?i:md5|sha1|sha256|sha384|sha512)[-=].+          # a digest that names its algorithm
    | (?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})  # UUID
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                       # ULID
    | [0-9TZ+/_=-]+                                     # numbers, dates and times
    """,
    re.VERBOSE,
)
_DIGEST_LABEL = re.compile(r"(?:md5|sha-?\d+):\x20?$", re.IGNORECASE)
_NAME_PART = re.compile(
    r"[A-Z]?[a-z]{0,15}\d*|[A-Z]{1,15}\d*|[a-z]*(?:[A-Z][a-z]{2,}\d*)+"
)

# Pre-tokenization regex for byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# BPE merging is quadratic in the length of a run of letters, so encode long strings in chunks.
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets by regex and by token efficiency, using the tiktoken rank file `vocabulary`.

    The efficiency check flags runs of at least `min_chars` letters, digits and `+/_-` with fewer
    than `max_chars_per_token` characters per token, except known digest and identifier formats.
    """

    vocabulary: str
    min_chars: int = 20
    max_chars_per_token: float = 1.7

    def spans(self, text: str) -> list[Span]:
        """Return all findings as (kind, start, end), sorted by start and then in `KINDS` order."""
        findings = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in _PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        covered = bytearray(len(text))
        for _, start, end in findings:
            covered[start:end] = b"\1" * (end - start)
        findings += [
            span for span in self._random_spans(text) if 0 in covered[span[1] : span[2]]
        ]
        return sorted(findings, key=lambda span: span[1])

    def _random_spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(
            rf"[A-Za-z0-9+/_-]{{{self.min_chars},}}={{0,2}}", text
        ):
            start, end = match.span()
            if _is_identifier(match[0]) or _DIGEST_LABEL.search(
                text, max(start - 9, 0), start
            ):
                continue
            encode = _load_encoding(self.vocabulary).encode_ordinary
            chunks = (
                text[i : min(i + _CHUNK_SIZE, end)]
                for i in range(start, end, _CHUNK_SIZE)
            )
            if end - start < self.max_chars_per_token * sum(
                map(len, map(encode, chunks))
            ):
                yield "random", start, end


def with_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and exclusive `end` of each finding.

    Offsets are in code points. A regex span covers the full match, and each pattern's matches are
    leftmost and non-overlapping. A `random` span is added unless regex matches fully cover it.
    Rows are scanned independently, and null text produces no findings.
    """
    return_type = "array<struct<kind: string, start: long, end: long>>"
    return docs.withColumn(
        "secrets", map_values(sanitize_text(), scanner.spans, return_type)
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    replacement: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each finding in `text` with `replacement`, merging overlapping spans.

    Rows without findings, including those with null text, are unchanged. For redacted rows,
    `length_column`, if given, is updated to the new length in code points.
    """

    def redact_text(text: str) -> str | None:
        parts, cursor = [], 0
        for _, start, end in scanner.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], replacement]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    redacted = map_values(sanitize_text(), redact_text, "string")
    lengths = (
        {length_column: F.coalesce(F.length(redacted), length_column)}
        if length_column
        else {}
    )
    return docs.withColumns({"text": F.coalesce(redacted, "text"), **lengths})


def _is_identifier(candidate: str) -> bool:
    """Check for a public digest or id, or a path or name composed of digests, ids and words."""
    return bool(_PUBLIC_ID_PATTERN.fullmatch(candidate)) or all(
        _PUBLIC_ID_PATTERN.fullmatch(segment)
        or all(map(_NAME_PART.fullmatch, re.split("[+_=-]", segment)))
        for segment in candidate.split("/")
    )


@lru_cache(maxsize=1)
def _load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        path, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
