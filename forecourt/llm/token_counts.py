"""Exact token counts for every prefix of a text, computed in one dynamic programming pass.

This relies on two properties of byte-pair encoding (BPE): dropping an encoding's last token gives
the encoding of the remaining text, and a token sequence is a valid encoding if and only if every
adjacent pair is. So exactly one token that ends a prefix is compatible with the last token of the
shorter prefix before it, and the count is that shorter prefix's count plus one. Truncating the full
text's tokens would give wrong counts: " unti" takes more tokens than " until".
"""

import re
from array import array
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from forecourt.llm.corpus import sanitize_text
from forecourt.llm.tasks import BoundedCache, map_slices

# Characters with the Unicode White_Space property.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_INDENT = re.compile(f"[{_SPACE}]{{2,}}")

# Tokens never span chunks, which end between letters and ASCII punctuation, or before whitespace.
_CHUNK = re.compile(
    rf" ?[^\W\d_]++(?=[\x00-/:-@\[-`{{-~])|[{_SPACE}]*+[^{_SPACE}]+|[{_SPACE}]+"
)


def with_prefix_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add `prefix_tokens`, where element i is the token count of the text's first i code points.

    `tokenizer` is the path to a byte-level BPE file for the `tokenizers` library. Counts match that
    library's output with no special tokens added; a special token in the text counts as one. Rows
    are counted independently, and a null or empty text gives [0].
    """
    _load_tokenizer(tokenizer)

    def count_prefix_tokens(texts: pa.Array) -> list[np.ndarray]:
        return list(
            map(_load_prefix_counter(tokenizer).prefix_counts, texts.to_pylist())
        )

    return docs.withColumn(
        "prefix_tokens", map_slices(sanitize_text(), count_prefix_tokens, "array<int>")
    )


def total_tokens() -> Column:
    """Return the token count of the full text."""
    return F.element_at("prefix_tokens", -1).cast("long")


def tokens_in_prefix(num_chars: Column | int) -> Column:
    """Return the token count of the first `num_chars` code points, clamped to the text length."""
    index = F.least(F.greatest(F.lit(num_chars), F.lit(0)), F.size("prefix_tokens") - 1)
    return F.get("prefix_tokens", index.cast("int")).cast("long")


def max_prefix_length(max_tokens: Column | int) -> Column:
    """Return the length of the longest prefix with at most `max_tokens` tokens."""
    max_tokens = F.greatest(F.lit(max_tokens), F.lit(0))
    # Counts are not monotonic (completing a word can lower them), so search from the end.
    within_limit = F.transform(
        F.reverse("prefix_tokens"), lambda count: count <= max_tokens
    )
    position_from_end = F.when(total_tokens() <= max_tokens, 1).otherwise(
        F.array_position(within_limit, True)
    )
    return F.size("prefix_tokens") - position_from_end


def truncate_to_tokens(max_tokens: Column | int) -> Column:
    """Truncate the text to its longest prefix with at most `max_tokens` tokens."""
    return F.left(sanitize_text(), max_prefix_length(max_tokens).cast("int"))


def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    is_byte_level_bpe = isinstance(
        pre_tokenizer, pre_tokenizers.ByteLevel
    ) and isinstance(model, models.BPE)
    if (
        not is_byte_level_bpe
        or tokenizer.normalizer
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE")
    return tokenizer


def _symbol_to_byte_map() -> dict[int, int]:
    """Map byte-level vocabulary symbols (U+0100 and up) to the unprintable bytes they represent."""
    alphabet = set(map(ord, pre_tokenizers.ByteLevel.alphabet()))
    return dict(
        enumerate((byte for byte in range(256) if byte not in alphabet), start=0x100)
    )


class _PrefixCounter:
    def __init__(self, path: str):
        self.tokenizer = _load_tokenizer(path)
        symbol_to_byte = _symbol_to_byte_map()
        self.ids = {
            token.translate(symbol_to_byte).encode("latin-1"): token_id
            for token, token_id in self.tokenizer.get_vocab(
                with_added_tokens=False
            ).items()
        }
        self.size = self.tokenizer.get_vocab_size()
        special_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        special_patterns = map(re.escape, sorted(special_tokens, key=len, reverse=True))
        self.special = re.compile(f"({'|'.join(special_patterns) or '(?!)'})")
        self.can_follow = BoundedCache(self._is_encoding, 40 << 20, lambda pair: 80)
        self.chunk_steps = BoundedCache(
            self._chunk_steps, 128 << 20, lambda chunk: 120 + 3 * len(chunk)
        )

    def prefix_counts(self, text: str) -> np.ndarray:
        """Return the token count of each prefix, from the empty string to the full text."""
        parts = self.special.split(text)
        deltas = [np.zeros(1, np.int16)]
        for preceding_text, special_token in zip(parts[::2], parts[1::2]):
            # A special token is encoded as ordinary text until its last character completes it.
            partial_deltas = self._steps(preceding_text + special_token[:-1])
            deltas += [
                partial_deltas,
                [self._steps(preceding_text).sum() + 1 - partial_deltas.sum()],
            ]
        return np.cumsum(
            np.concatenate([*deltas, self._steps(parts[-1])]), dtype=np.int32
        )

    def _steps(self, text: str) -> np.ndarray:
        """Return the per-character token count deltas for a text without special tokens."""
        packed = b"".join(map(self.chunk_steps.__getitem__, _CHUNK.findall(text)))
        return np.frombuffer(packed, np.int16)

    def _chunk_steps(self, chunk: str) -> bytes:
        is_single_word = chunk.removeprefix(" ").isalpha()
        counts = (
            self._word_counts(chunk) if is_single_word else self._mixed_counts(chunk)
        )
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _mixed_counts(self, chunk: str) -> list[int]:
        """Return prefix token counts for a multi-word chunk.

        Contractions and leading whitespace are pre-tokenized differently when truncated.
        """
        counts = [0]
        for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(chunk):
            word = chunk[start:end]
            counts += [counts[-1] + count for count in self._word_counts(word)[1:]]
            if word in ("'re", "'ve", "'ll"):
                counts[-2] = counts[-3] + 1
        if indent := _INDENT.match(chunk):
            counts[indent.end()] = self._word_counts(indent[0])[-1]
        return counts

    def _word_counts(self, word: str) -> list[int]:
        """Compute prefix token counts for one word by dynamic programming over its bytes."""
        data = word.encode()
        get_token_id = self.ids.get
        can_follow = self.can_follow
        last_token_keys = [-self.size]
        counts = [0]
        start = 0
        for end in range(1, len(data) + 1):
            # Fast path: the last token usually just extends by one byte.
            token_id = get_token_id(data[start:end])
            if token_id is None or not can_follow[last_token_keys[start] + token_id]:
                for start in range(end - 1, -1, -1):
                    token_id = get_token_id(data[start:end])
                    if (
                        token_id is not None
                        and can_follow[last_token_keys[start] + token_id]
                    ):
                        break
            last_token_keys.append(token_id * self.size)
            counts.append(counts[start] + 1)
        if len(data) == len(word):
            return counts
        return [
            count for count, byte in zip(counts, data + b" ") if byte & 0xC0 != 0x80
        ]

    def _is_encoding(self, pair: int) -> bool:
        """Check if the packed pair `first * size + second` re-encodes to itself (-1 = no token)."""
        token_ids = [token_id for token_id in divmod(pair, self.size) if token_id >= 0]
        reencoded = self.tokenizer.model.tokenize(
            "".join(map(self.tokenizer.id_to_token, token_ids))
        )
        return [token.id for token in reencoded] == token_ids


@lru_cache(maxsize=1)
def _load_prefix_counter(path: str) -> _PrefixCounter:
    return _PrefixCounter(path)
