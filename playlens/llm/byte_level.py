"""Byte-level pre-tokenization of short strings. For one word, a tokenizer library call costs more than the merges."""

from __future__ import annotations

import re
import unicodedata
from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tokenizers.pre_tokenizers import PreTokenizer

# Up to the end of Cyrillic, all current Unicode versions classify letters, numbers and whitespace identically.
FAST_PATH_CODE_POINT_LIMIT = 0x530

_SPACES = r"\t-\r \x85\xa0"
_LETTERS, _NUMBERS = (
    "".join(
        chr(code)
        for code in range(FAST_PATH_CODE_POINT_LIMIT)
        if unicodedata.category(chr(code))[0] == category
    )
    for category in "LN"
)

# The byte-level split pattern: English contractions, then runs of one character class with an optional leading space.
_PRE_TOKEN_PATTERN = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    rf"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_FALLBACK_CHAR_PATTERN = re.compile(rf"[^\0-{chr(FAST_PATH_CODE_POINT_LIMIT - 1)}]")

# Vocabularies map visible bytes to their Latin-1 characters, and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def pre_tokenize(text: str, pre_tokenizer: PreTokenizer) -> list[str]:
    """Split ``text`` like the byte-level ``pre_tokenizer``, calling it only if a character is outside the fast path."""
    if _FALLBACK_CHAR_PATTERN.search(text):
        return [pre_token for pre_token, _ in pre_tokenizer.pre_tokenize_str(text)]
    return list(map(spelled_in_bytes, _PRE_TOKEN_PATTERN.findall(text)))


def spelled_in_bytes(text: str) -> str:
    """Convert ``text`` to its byte-level vocabulary representation."""
    return text.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
