"""Encoding with the ``tokenizers`` library inside tasks."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import suppress
from string import punctuation
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer

from pointsmith.llm import arrays
from pointsmith.llm.word_merges import WordMerger
from pointsmith.llm.workers import WorkerCache

_ENCODE_BATCH_SIZE = 2_000
_WORD_CACHE_SIZE = 200_000
_MAX_PLAIN_WORD_LENGTH = 32
# No letter in this range combines with another when a text is normalised.
_LATIN_GREEK_CYRILLIC = range(0x530)
_MIXED_WHITE_SPACE = " It's  a\tb,\n\n12 34 .\r\n- é\x0b's \x0c"


def load_tokenizer(path: str) -> Tokenizer:
    """Read a ``tokenizer.json``, without any truncation or padding that it asks for."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_in_batches(tokenizer: Tokenizer, texts: list[str]) -> Iterator[Encoding]:
    """Encode texts without added begin or end tokens, on the one core that a task has."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for first in range(0, len(texts), _ENCODE_BATCH_SIZE):
        some = texts[first : first + _ENCODE_BATCH_SIZE]
        yield from tokenizer.encode_batch_fast(some, add_special_tokens=False)


class TextEncoder:
    """Gives the token ids of texts, as the library does.

    A tokenizer that drops white space encodes each word on its own, so the distinct words of a
    batch are encoded once: short ones of plain letters side by side, and the others by the library,
    behind a cache. Each shortcut is taken only if the tokenizer, when probed, agrees with it.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._other_words: WorkerCache[str, bytes] = WorkerCache(_WORD_CACHE_SIZE)
        settings = json.loads(tokenizer.to_str())
        added = [token["content"] for token in settings["added_tokens"]]
        drops_space = self._is_sum_of_parts(
            _MIXED_WHITE_SPACE, _MIXED_WHITE_SPACE.split()
        )
        self.by_word = drops_space and all(
            t.split() == [t] and not t.isalpha() for t in added
        )
        self._ends_word = np.zeros(256, bool)
        self._plain_word = None
        if (
            self.by_word
            and tokenizer.pre_tokenizer
            and not settings["model"].get("ignore_merges")
        ):
            for mark in set(punctuation) - set("".join(added)):
                pretokens = tokenizer.pre_tokenizer.pre_tokenize_str(f"a{mark}")
                is_parted = len(pretokens) == 2 and self._is_sum_of_parts(
                    f"a{mark}", ["a", mark]
                )
                self._ends_word[ord(mark)] = is_parted
            with suppress(KeyError):
                self._merger = WordMerger(settings["model"])
                self._plain_word = self._pattern_of_plain_words()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self.by_word:
            return _unpack_token_ids(
                list(self._packed_ids(arrays.to_python_list(texts)))
            )
        spaced = self._with_blanks_before_marks(texts)
        words_of_texts, words = arrays.dictionary_encode_lists(
            pc.ascii_split_whitespace(spaced)
        )
        return arrays.substitute(words_of_texts, self._encode_words(words))

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        def by_library(some: pa.Array) -> pa.ListArray:
            return _unpack_token_ids(
                self._other_words.values(arrays.to_python_list(some), self._packed_ids)
            )

        if not self._plain_word:
            return by_library(words)
        is_plain = pc.match_substring_regex(words, self._plain_word).to_numpy(
            zero_copy_only=False
        )
        plain = self._merger.encode(pc.utf8_lower(words.filter(is_plain)))
        places = (
            np.where(is_plain, np.cumsum(is_plain), len(plain) + np.cumsum(~is_plain))
            - 1
        )
        return pa.concat_arrays([plain, by_library(words.filter(~is_plain))]).take(
            places
        )

    def _with_blanks_before_marks(self, texts: pa.Array) -> pa.Array:
        """Part punctuation from the ASCII letter before it, which leaves far more words plain."""
        data, offsets = arrays.raw_bytes(texts)
        marks = np.flatnonzero(self._ends_word.take(data))
        before = data[marks - 1] | 0x20
        cuts = marks[(before >= ord("a")) & (before <= ord("z"))]
        spaced = np.insert(data, cuts, ord(" "))
        return arrays.to_binary_array(
            spaced, offsets + np.searchsorted(cuts, offsets)
        ).view("string")

    def _pattern_of_plain_words(self) -> str | None:
        """Words of the letters that the tokenizer does no more to than put in lower case."""
        letters = [
            chr(point) for point in _LATIN_GREEK_CYRILLIC if chr(point).isalpha()
        ]
        probes = [f"{letter}in{letter}" for letter in letters]
        merged = self._merger.encode(pc.utf8_lower(pa.array(probes))).to_pylist()
        expected = encode_in_batches(self._tokenizer, probes)
        plain = [
            letter
            for letter, ids, true in zip(letters, merged, expected)
            if ids == true.ids
        ]
        return f"^[{''.join(plain)}]{{1,{_MAX_PLAIN_WORD_LENGTH}}}$" if plain else None

    def _is_sum_of_parts(self, text: str, parts: list[str]) -> bool:
        whole, *encoded_parts = self._packed_ids([text, *parts])
        return whole == b"".join(encoded_parts)

    def _packed_ids(self, texts: list[str]) -> Iterator[bytes]:
        for encoding in encode_in_batches(self._tokenizer, texts):
            yield pack(f"<{len(encoding)}I", *encoding.ids)


def _unpack_token_ids(packed: list[bytes]) -> pa.ListArray:
    data, offsets = arrays.raw_bytes(pa.array(packed, pa.binary()))
    return arrays.to_list_array(data.view("<u4"), offsets // 4)
