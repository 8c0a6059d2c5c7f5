"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Token ids are little-endian uint32, the format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 400_000

_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 2_000
# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)


class TextEncoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across pre-tokenizer boundaries, and words repeat often in natural text,
    so texts are split at those boundaries and the token ids are cached per word. For other tokenizer types,
    texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo: dict[str, bytes] = {}
        config = json.loads(definition)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        self._can_cut = (
            is_byte_level
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. ``texts`` must not contain nulls."""
        texts = pa.concat_arrays([texts.cast(pa.large_string())])
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1)
        boundaries = self._cuts(texts, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), texts.buffers()[2]
        )
        words = pc.dictionary_encode(words)
        ids = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids_by_text = pa.LargeListArray.from_arrays(
            np.searchsorted(boundaries, offsets), ids.take(words.indices)
        )
        return pc.binary_join(
            ids_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _cuts(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which it is safe to split.

        These are text boundaries, spaces before a word, and ends of ASCII words followed by a byte below ``A``,
        such as punctuation or a line break.
        """
        is_boundary = np.zeros(offsets[-1] + 1, bool)
        if self._can_cut and offsets[-1]:
            data = np.frombuffer(texts.buffers()[2], np.uint8, offsets[-1])
            is_boundary[:-2] = (data[:-1] == ord(" ")) & ~np.isin(
                np.arange(256), _WHITESPACE_LEAD_BYTES
            ).take(data[1:])
            is_boundary[offsets - 1] = False
            is_boundary[1:-1] |= ((data[:-1] | 0x20) - ord("a") < 26) & (
                data[1:] < ord("A")
            )
            for token in self._added_tokens:
                for row in np.flatnonzero(pc.match_substring(texts, token)):
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        packed_ids = list(map(self._memo.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for start, stop in pairwise(
            [*range(0, len(cache_misses), _WORDS_PER_CALL), len(cache_misses)]
        ):
            uncached_words = words[cache_misses[start:stop]].tolist()
            encodings = self._tokenizer.encode_batch_fast(
                uncached_words, add_special_tokens=False
            )
            for index, word, encoding in zip(
                cache_misses[start:stop], uncached_words, encodings
            ):
                packed_ids[index] = np.array(encoding.ids, ID_TYPE).tobytes()
                if (
                    len(word) <= _MAX_CACHED_WORD_LENGTH
                    and len(self._memo) < MAX_CACHED_WORDS
                ):
                    self._memo[word] = packed_ids[index]
        return packed_ids
