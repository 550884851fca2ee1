"""Encode text to token ids using a ``tokenizers`` file, caching the result for each distinct word.

Byte-level tokenizers pre-tokenize text with a regex before merging bytes, and no token crosses those boundaries. Texts
are therefore split into chunks where the regex is guaranteed to split, and only uncached chunks are tokenized.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from playtally.llm.arrays import (
    to_binary_column,
    to_ragged_bytes,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")

_REMEMBERED_PARTS = 650_000
# The two tokenizer configurations known to be safe to split, as they appear in tokenizer files.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLITTABLE_CONFIGS = [
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {"type": "Sequence", "normalizers": _NORMALIZERS},
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, {**_BYTE_LEVEL, "use_regex": False}],
        },
    ),
]
_LATIN_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents for ``encoder``, so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class _TokenCache(dict[str, bytes]):
    """Caches token ids by chunk. Evicts the newest quarter when full, since common words tend to be seen first."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self._encode = encode

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= _REMEMBERED_PARTS:
            for _ in range(len(self) // 4):
                self.popitem()
        ids = self[chunk] = self._encode(chunk)
        return ids


class Encoder:
    """Encodes texts without adding special tokens. Special token strings in the input are treated as ordinary text."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = (
            config["normalizer"],
            config["pre_tokenizer"],
        ) in _SPLITTABLE_CONFIGS and all(
            token["special"] for token in config["added_tokens"]
        )
        self._ids_of = self._encode_text
        if self._may_cut:
            self._merge = self._tokenizer.model.tokenize
            self._spelling = {
                ord(letter): self._spelled(letter + "a")[:-1]
                for letter in " " + _LATIN_LETTERS
            }
            self._ids_of = _TokenCache(self._encode_part).__getitem__

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the per-text offsets."""
        data, offsets = to_ragged_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[1 : len(data)] = _is_safe_split(data)
            # Don't split before a text's last byte: the lookahead may have read the first byte of the next text.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_column(data, boundaries).dictionary_encode()

        encoded_chunks = list(
            map(
                self._ids_of,
                chunks.dictionary.cast(pa.large_string()).to_numpy(
                    zero_copy_only=False
                ),
            )
        )
        sizes = (
            np.fromiter(map(len, encoded_chunks), np.int64, len(encoded_chunks))
            // ID_TYPE.itemsize
        )
        indices = np.asarray(chunks.indices, np.int64)
        ids = np.frombuffer(b"".join(encoded_chunks), np.uint32)[
            concat_ranges(lengths_to_offsets(sizes)[indices], sizes[indices])
        ]
        token_offsets = lengths_to_offsets(sizes[indices])[
            np.searchsorted(boundaries, offsets)
        ]
        return np.insert(ids, token_offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        ), token_offsets + np.arange(len(token_offsets))

    def _spelled(self, word: str) -> str:
        """Return the normalized, pre-tokenized form of a word, as passed to the merge step."""
        normalizer = self._tokenizer.normalizer
        normalized = word if normalizer is None else normalizer.normalize_str(word)
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    def _encode_text(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()

    def _encode_part(self, chunk: str) -> bytes:
        # Fast path: plain words are never split further, so skip the pipeline steps that take two thirds of the time.
        if _PLAIN_WORD.fullmatch(chunk):
            return array(
                "I",
                [token.id for token in self._merge(chunk.translate(self._spelling))],
            ).tobytes()
        return self._encode_text(chunk)


def _is_safe_split(data: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries between adjacent bytes where both supported configurations split.

    Both split between a Latin letter and a non-letter ASCII character, before a space adjacent to a visible character,
    and around a newline followed by a visible character. Only Latin-1 characters are considered visible here.
    """
    padded = np.pad(data, 1)
    # Characters À to ÿ share a UTF-8 lead byte, and all except × and ÷ are letters.
    is_accented_lead = padded == 0xC3
    ends_letter = (padded | 32) - np.uint8(ord("a")) < 26
    ends_letter[1:] |= is_accented_lead[:-1] & (padded[1:] | 32 != 0xB7)
    is_visible = (padded - np.uint8(ord("!")) <= ord("~") - ord("!")) | is_accented_lead
    before = slice(1, -2)
    after = slice(2, -1)
    lookahead = slice(3, None)
    ends_word = ends_letter[before] & ~ends_letter[after] & (padded[after] < 128)
    at_space = (padded[after] == ord(" ")) & (
        is_visible[before] | is_visible[lookahead]
    )
    starts_line = (data == ord("\n")) & is_visible[2:]
    return ends_word | at_space | starts_line[:-1] | starts_line[1:]


@cache
def encoder(definition: str) -> Encoder:
    """Return the per-process encoder for a tokenizer definition. Its token cache is reused across tasks."""
    return Encoder(definition)
