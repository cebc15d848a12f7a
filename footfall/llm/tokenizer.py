"""Encode text with a ``tokenizers`` vocabulary file, caching the token ids of each distinct word per worker.

For tokenizers that split on whitespace before merging, a text's token ids are the concatenated ids of its words. Most
words in a corpus are repeats, so cache lookups are several times faster than encoding whole texts.
"""

from __future__ import annotations

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
)
from footfall.tasks import register_pickle_by_value

MAX_REMEMBERED_WORDS = 1_500_000
WORDS_PER_CALL = 4096

# Control characters, the space character, and the UTF-8 lead bytes of all other whitespace.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
PUNCTUATION = b".,;:!?)"

# Normalizer and pre-tokenizer steps that never operate across whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False},
)
COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` and appends ``end_id``.

    Broadcast it so that each worker reuses one instance, and its word cache, across tasks.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_word = _splits_on_whitespace(config)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._starts_word = ~_byte_mask(
            WHITESPACE_LEAD_BYTES
            + bytes(added_token[0] for added_token in added_tokens)
        )
        self._ends_word = _byte_mask(PUNCTUATION) & ~_byte_mask(b"".join(added_tokens))
        self._end_id = end_id
        self._tokenizer: Tokenizer | None = None
        self.largest_id = max(
            end_id, *Tokenizer.from_str(self._definition).get_vocab().values()
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one uint32 array, along with the text boundary offsets."""
        data, text_offsets = get_bytes_and_offsets(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._entries(words.dictionary)
        starts = self._offsets[cache_indices]
        codes = words.indices.to_numpy()
        lengths = (self._offsets[cache_indices + 1] - starts)[codes]
        ids = self._ids[concat_ranges(starts[codes], lengths)]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return split offsets that no token spans. A space joins the next word; newlines and punctuation are split off."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._by_word:
            separators = np.flatnonzero(
                (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
            )
            separators = separators[
                self._starts_word[data[separators + 1]] & ~is_boundary[separators + 1]
            ]
            is_boundary[separators] = True
            is_boundary[separators[data[separators] == ord("\n")] + 1] = True
            before_punctuation = np.flatnonzero(self._ends_word[data[1:]])
            is_boundary[
                before_punctuation[
                    _byte_mask(string.ascii_letters.encode())[data[before_punctuation]]
                ]
                + 1
            ] = True
        return np.flatnonzero(is_boundary)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        while max(len(self._words), self._words.nbytes // 32) > MAX_REMEMBERED_WORDS:
            self._forget_later_half()
        # Keep the hash table small by building it from the requested words and probing it with the much larger cache.
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        return cache_indices

    def _learn(self, words: pa.Array) -> None:
        if self._tokenizer is None:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        ids, offsets = [self._ids], [self._offsets]
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = words.slice(start, WORDS_PER_CALL).to_numpy(zero_copy_only=False)
            strings = [word.decode(errors="replace") for word in chunk]
            encoded = [
                word.ids
                for word in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
            offsets.append(offsets[-1][-1] + np.cumsum(list(map(len, encoded))))
        self._words = pa.concat_arrays([self._words, words])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache, since the words seen first tend to be the most frequent."""
        n_retained = len(self._words) // 2
        self._words, self._offsets = (
            self._words[:n_retained],
            self._offsets[: n_retained + 1],
        )
        self._ids = self._ids[: self._offsets[-1]]


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _splits_on_whitespace(config: dict) -> bool:
    """Return whether words can be encoded independently. Any unrecognized step forces whole-text encoding."""

    def get_steps(step: dict | None, key: str) -> list[dict]:
        return step.get(key, [step]) if step else []

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    first_step, *remaining_steps = get_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    allowed_steps = WORD_LOCAL_STEPS + (
        (COLLAPSE_WHITESPACE_STEP,) if first_step.get("type") == "Split" else ()
    )
    added_tokens_supported = not any(
        any(
            token[option]
            for option in ("lstrip", "rstrip", "normalized", "single_word")
        )
        or any(map(str.isspace, token["content"]))
        for token in config["added_tokens"]
    )
    other_steps = get_steps(config["normalizer"], "normalizers") + remaining_steps
    return (
        added_tokens_supported
        and matches_any(first_step, SPLITTING_STEPS)
        and all(matches_any(step, allowed_steps) for step in other_steps)
    )


register_pickle_by_value(__name__)
