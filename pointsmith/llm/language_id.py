"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases found in each language's reference text, or
specimen. Encoding a phrase takes about log2(specimen length) bits, so the total bits per byte
estimate the text's cross entropy under that language. The language with the lowest is predicted.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    octet_length,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from pointsmith.llm import arrays
from pointsmith.llm.corpus import text_or_empty, with_struct_fields
from pointsmith.llm.suffix_automaton import SEPARATOR, PhraseParser
from pointsmith.llm.workers import broadcast_object

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 256
_OVERSAMPLING = 4
_SPARE_BITS = 128


def fit_language_identifier(
    labelled_docs: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    sample_rows: int = 512,
    specimen_bytes: int = 32_000,
) -> CrossParser:
    """Build a reference text of at most ``specimen_bytes`` for each language.

    It contains one excerpt from each of up to ``sample_rows`` distinct texts. Texts are sampled by
    hash from the whole table, so the result is independent of row order, partitioning and IDs. Rows
    with no label or no letters are ignored; if no rows remain, the model has no languages.
    """
    valid_docs = labelled_docs.select(
        col(label).cast("string").alias("label"), text_or_empty(text).alias("text")
    ).filter((col("label") != UNDETERMINED) & col("text").rlike(_LETTER))
    hashed = valid_docs.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    distinct_counts = hashed.groupBy("label").agg(approx_count_distinct("draw"))
    label_counts = dict(
        distinct_counts.orderBy("label").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"Column {label} has more than {MAX_LANGUAGES} languages.")
    if not label_counts:
        return CrossParser({})

    # Downsample by hash first so each window partition is a few times the sample size at any scale.
    n_texts = create_map(
        *(lit(item) for pair in label_counts.items() for item in pair)
    )[col("label")]
    downsampled = hashed.filter(
        col("draw") / 2.0**63 * n_texts < _OVERSAMPLING * sample_rows
    )
    max_start = greatest(length("text") - _EXCERPT_CHARACTERS, lit(0)) + 1
    excerpt = substring(
        "text", (col("draw") % max_start + 1).cast("int"), _EXCERPT_CHARACTERS
    )
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    sample = (
        downsampled.select("label", "draw", excerpt.alias("excerpt"))
        .distinct()
        .select("label", row_number.alias("place"), "excerpt")
        .filter(col("place") <= sample_rows)
    )
    excerpts: dict[str, list[str]] = {}
    for language, _, passage in sorted(sample.collect()):
        excerpts.setdefault(language, []).append(passage)
    return CrossParser(
        {
            language: normalise(pa.array([" ".join(passages)]))[1:][
                :specimen_bytes
            ].tobytes()
            for language, passages in excerpts.items()
        }
    )


def identify_languages(
    docs: DataFrame, model: CrossParser, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte``, based only on each row's full text.

    ``score`` is the predicted language's likelihood normalised over the known languages, and
    ``bits_per_byte`` is its cross entropy. Ties go to the first label in sort order. A text that is
    null or has no letters gets ``und``, score 0 and null entropy, as does every text if the model
    is empty. Each input row yields one output row, including duplicates. Existing columns are
    preserved unless a new column has the same name. Only the reference texts are broadcast, and
    there is no shuffle.
    """
    broadcast_model = broadcast_object(docs.sparkSession, CrossParser(model.specimens))

    @arrow_udf("lang_pred string, score double, bits_per_byte double")
    def identify(texts: pa.Array) -> pa.Array:
        return arrays.map_in_chunks(broadcast_model.value.identify, texts)

    return with_struct_fields(docs, identify(text_or_empty(text)))


def filter_known_languages(
    docs: DataFrame,
    model: CrossParser,
    *,
    text: str = "text",
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Drop documents that are undetermined, ambiguous or match no known language.

    A text matches a language only if the reference text helps to compress it. This is unreliable
    for short texts, so each text gets a fixed allowance of bits on top of ``max_bits_per_byte``. If
    the model is empty, only texts without letters are dropped. All columns of the remaining rows
    are preserved, regardless of their names.
    """
    if not model.specimens:
        return docs.filter(text_or_empty(text).rlike(_LETTER))
    packed_rows = docs.select(struct("*").alias("row"), col(text).alias("body"))
    excess_bits = (col("bits_per_byte") - max_bits_per_byte) * octet_length("body")
    is_known = (col("score") >= min_score) & (excess_bits <= _SPARE_BITS)
    return (
        identify_languages(packed_rows, model, text="body")
        .filter(is_known)
        .select("row.*")
    )


class CrossParser:
    """Holds a normalised reference text per language. Each worker builds the automata lazily."""

    def __init__(self, specimens: Mapping[str, bytes]) -> None:
        self.specimens = dict(sorted(specimens.items()))

    @cached_property
    def _parsers(self) -> list[PhraseParser]:
        return [PhraseParser(specimen) for specimen in self.specimens.values()]

    def identify(self, texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letter & bool(self.specimens)
        label_idx = np.full(len(texts), len(self.specimens))
        scores, entropies = np.zeros((2, len(texts)))
        if is_scorable.any():
            bits, lengths = self._description_lengths(texts.filter(is_scorable))
            min_bits = bits.min(axis=0)
            label_idx[is_scorable] = bits.argmin(axis=0)
            scores[is_scorable] = 1 / np.exp2(min_bits - bits).sum(axis=0)
            entropies[is_scorable] = min_bits / lengths
        labels = pa.array([*self.specimens, UNDETERMINED]).take(label_idx)
        fields = [labels, pa.array(scores), pa.array(entropies, mask=~is_scorable)]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )

    def _description_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's encoding cost in bits per language, and its normalised byte length."""
        data = normalise(texts)
        starts = np.flatnonzero(data == SEPARATOR)
        phrase_counts = [
            np.add.reduceat(parser.phrase_starts(data), starts, dtype=np.int32) - 1
            for parser in self._parsers
        ]
        # A phrase is a reference position or a literal byte, so tiny references are not favoured.
        bits_per_phrase = np.log2(
            [[len(specimen) + 256] for specimen in self.specimens.values()]
        )
        return (
            np.array(phrase_counts) * bits_per_phrase,
            np.diff(starts, append=len(data)) - 1,
        )


def normalise(texts: pa.Array) -> np.ndarray:
    """Lowercase the texts and concatenate their bytes, prefixing each text with a separator.

    Digits, punctuation and whitespace say little about a language, so each run of non-letter ASCII
    characters is collapsed to a single space.
    """
    lowered, offsets = arrays.raw_bytes(pc.utf8_lower(texts))
    data = np.insert(lowered, offsets[:-1], SEPARATOR)
    is_non_letter = (data < ord("a")) | ((data > ord("z")) & (data < 0x80))
    data[is_non_letter] = ord(" ")
    return data[~(is_non_letter & np.roll(is_non_letter, 1))]
