"""Encode text with `tokenizers`, caching token IDs per word when that gives identical output."""

import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

from forecourt.llm.tasks import BoundedCache

ID_BYTES = 4

# Letters below this code point (Latin, Greek and Cyrillic) normalize independently of context.
_END_OF_PLAIN_LETTERS = 0x530


@lru_cache(maxsize=1)
def encoder(path: str) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 as 32-bit token IDs without adding special tokens."""
    word_encoder = _WordEncoder(path)
    # A tokenizer that has an end-of-word suffix and drops whitespace encodes words independently.
    end_of_word_suffix = getattr(
        word_encoder.tokenizer.model, "end_of_word_suffix", None
    )
    if end_of_word_suffix and not word_encoder.encode_whole(b" \t\n\v\f\r"):
        return word_encoder.encode_by_word
    return word_encoder.encode_whole


class _WordEncoder:
    """Tokenizer wrapper that bypasses normalization and pre-tokenization where possible.

    Those steps cost several times as much as BPE merging, so the tokenizer is probed once for each
    letter's normalized mid-word form and for the punctuation that ends a word. Words made up of
    those letters are then passed directly to the tokenizer's model.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        letters = filter(str.isalpha, map(chr, range(_END_OF_PLAIN_LETTERS)))
        splits = {letter: self._split(f"a{letter}a") for letter in letters}
        self.spelling = {
            ord(c): parts[0][1:-1] for c, parts in splits.items() if len(parts) == 1
        }
        delimiters = [
            re.escape(c) for c in string.punctuation if self._split(f"a{c}a")[0] == "a"
        ]
        alphabet = "".join(map(chr, self.spelling))
        self.letters = re.compile(f"[{alphabet}]++(?={'|'.join(['$', *delimiters])})")
        self.words = BoundedCache(
            self._encode_word, 160 << 20, lambda word: 120 + 3 * len(word)
        )

    def encode_whole(self, text: bytes) -> bytes:
        encoded = self.tokenizer.encode(text.decode(), add_special_tokens=False)
        return array("I", encoded.ids).tobytes()

    def encode_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.words.__getitem__, text.split()))

    def _encode_word(self, word: bytes) -> bytes:
        match = self.letters.match(word.decode())
        if not match:
            return self.encode_whole(word)
        if len(prefix := match[0].encode()) < len(word):
            return self.words[prefix] + self.words[word[len(prefix) :]]
        tokens = self.merge(match[0].translate(self.spelling))
        return array("I", [token.id for token in tokens]).tobytes()

    def _split(self, text: str) -> list[str]:
        normalizer = self.tokenizer.normalizer
        splitter = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(text) if normalizer else text
        return (
            [part for part, _ in splitter.pre_tokenize_str(normalized)]
            if splitter
            else [normalized]
        )
