"""Turning batches of texts into token ids inside tasks, with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playlens.llm.byte_level import spelled_in_bytes

# A worker remembers the ids of words until these take this much memory. The common ones come first.
REMEMBERED_BYTES = 24 * 2**20

_WORDS_PER_CALL = 512

# A plain word is a run of Latin letters, with any punctuation after it.
_LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
_PLAIN_WORD = f"^(?P<letters>{_LETTERS})(?P<stops>[.,;:!?]*)$"

# Normalizers that treat a word alike wherever it stands, and leave letters letters.
_WORD_LEVEL_NORMALIZERS = (
    *({"type": name} for name in ("NFC", "NFKC", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Splitters that drop all white space, keep a run of letters whole, and part it from punctuation.
_WORD_LEVEL_PRE_TOKENIZERS = (
    *({"type": name} for name in ("Whitespace", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class Encoder:
    """Gives the ids that the library gives for whole texts, with no special token added and nothing cut or padded.

    If the tokenizer is known to drop white space and never to look across it, the library encodes each different word
    only once, apart from the punctuation after it. Any other tokenizer is given the whole texts.
    """

    def __init__(self, definition: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.is_wordwise = _can_encode_per_word(parsed := json.loads(definition))
        self._ignores_case = {"type": "Lowercase"} in _get_stage_steps(
            parsed, "normalizer", "normalizers"
        )
        self._reads_bytes = (
            len(_get_stage_steps(parsed, "pre_tokenizer", "pretokenizers")) > 1
        )
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def largest_id(self) -> int:
        """The largest id that a text can give."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, which must not be null, one after the other, and where those of each text end."""
        if not self.is_wordwise:
            encoded = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return np.concatenate(
                [np.array(one.ids, np.uint32) for one in encoded]
            ), np.cumsum(list(map(len, encoded)))
        split = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = split.flatten().dictionary_encode()
        per_word = self._ids_of_words(words.dictionary).take(words.indices)
        return (
            per_word.flatten().to_numpy(),
            per_word.offsets.to_numpy()[split.offsets.to_numpy()[1:]],
        )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        letters, stops = pc.extract_regex(words, _PLAIN_WORD).flatten()
        letters = pc.utf8_lower(letters) if self._ignores_case else letters
        pieces = pa.concat_arrays(
            [pc.coalesce(letters, words), stops.fill_null("")]
        ).dictionary_encode()
        in_pairs = self._ids_of_pieces(pieces.dictionary).take(
            pieces.indices.to_numpy().reshape(2, -1).T.ravel()
        )
        return pa.ListArray.from_arrays(
            in_pairs.offsets.to_numpy()[::2], in_pairs.values
        )

    def _ids_of_pieces(self, pieces: pa.Array) -> pa.ListArray:
        places = pc.index_in(self._pieces, pieces)
        known = places.drop_null().to_numpy()
        is_new = np.ones(len(pieces), bool)
        is_new[known] = False
        is_bare = pc.match_substring_regex(pieces, f"^{_LETTERS}$").to_numpy(
            zero_copy_only=False
        )
        bare = np.flatnonzero(is_new & is_bare)
        others = np.flatnonzero(is_new & ~is_bare)
        new_pieces = [pieces.take(bare), pieces.take(others)]
        new_ids = [
            self._by_the_model(new_pieces[0].to_pylist()),
            self._by_all_steps(new_pieces[1].to_pylist()),
        ]
        found = pa.concat_arrays([self._ids.filter(places.is_valid()), *new_ids])
        if self._pieces.nbytes + self._ids.nbytes < REMEMBERED_BYTES:
            self._pieces = pa.concat_arrays([self._pieces, *new_pieces])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return found.take(np.argsort(np.concatenate([known, bare, others])))

    def _by_the_model(self, pieces: list[str]) -> pa.ListArray:
        """For runs of Latin letters, which the steps before the model would at most spell in bytes."""
        tokenized = map(
            self._tokenizer.model.tokenize,
            map(spelled_in_bytes, pieces) if self._reads_bytes else pieces,
        )
        return pa.array(
            [[token.id for token in tokens] for tokens in tokenized], self._ids.type
        )

    def _by_all_steps(self, pieces: list[str]) -> pa.ListArray:
        ids, counts = [], [[0]]
        for start in range(0, len(pieces), _WORDS_PER_CALL):
            part = pieces[start : start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(
                part, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            counts.append(
                np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(part))
            )
        return pa.ListArray.from_arrays(
            np.concatenate(counts).cumsum(), pa.array(ids, pa.uint32())
        )


def _can_encode_per_word(definition: dict) -> bool:
    first, *later = _get_stage_steps(definition, "pre_tokenizer", "pretokenizers") or [
        None
    ]
    # An added token must lie within one word, and have a character that no plain word has.
    added = [token["content"] for token in definition.get("added_tokens", [])]
    return (
        all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in _get_stage_steps(definition, "normalizer", "normalizers")
        )
        and first in _WORD_LEVEL_PRE_TOKENIZERS
        and [(step["type"], step.get("add_prefix_space")) for step in later]
        in ([], [("ByteLevel", False)])
        and not definition["model"].get("dropout")
        and all(re.fullmatch(r"\S*[<\[]\S*", content) for content in added)
    )


def _get_stage_steps(definition: dict, stage: str, listed_as: str) -> list[dict]:
    return (
        definition[stage].get(listed_as, [definition[stage]])
        if definition.get(stage)
        else []
    )
