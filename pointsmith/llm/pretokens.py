"""Split texts into pre-tokens, the units within which byte-level BPE applies merges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from pointsmith.llm import arrays

# The split pattern of the GPT-2 family of byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_find_pretokens = regex.compile(SPLIT_PATTERN).findall

# Whether a recently added character is a letter depends on the regex engine's Unicode version.
# The few words containing one fall back to the slower engine of the tokenizers library.
_UNKNOWN_CHARACTER_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]"
_SPLITTER = Split(Regex(SPLIT_PATTERN), "isolated")

# The leading UTF-8 bytes of all control and whitespace characters.
_MAY_BEGIN_WHITE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def split_pretokens(texts: pa.Array) -> tuple[pa.ListArray, pa.Array]:
    """Return dictionary-encoded pre-tokens: indices per text, and the distinct values as bytes.

    A space before a visible character always starts a match, whatever precedes it. Texts are split
    there first, so the pattern runs once per distinct word instead of once per occurrence.
    """
    word_indices, words = arrays.dictionary_encode_lists(_split_before_words(texts))
    words = words.cast(pa.string())
    matches = list(map(_find_pretokens, arrays.to_python_list(words)))
    for index in pc.indices_nonzero(
        pc.match_substring_regex(words, _UNKNOWN_CHARACTER_PATTERN)
    ).to_pylist():
        matches[index] = [
            pretoken for pretoken, _ in _SPLITTER.pre_tokenize_str(words[index].as_py())
        ]
    pretoken_indices, pretokens = arrays.dictionary_encode_lists(
        pa.array(matches, pa.list_(pa.string()))
    )
    return arrays.substitute(word_indices, pretoken_indices), pretokens.cast(
        pa.binary()
    )


def _split_before_words(texts: pa.Array) -> pa.ListArray:
    data, text_offsets = arrays.raw_bytes(texts)
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_offsets[~_MAY_BEGIN_WHITE_SPACE[data[space_offsets + 1]]]] = True
    # Don't split at a trailing space: the byte after it belongs to the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_list_array(
        arrays.to_binary_array(data, boundaries),
        np.searchsorted(boundaries, text_offsets),
    )
