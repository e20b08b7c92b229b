"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import counts_to_parent_indices
from shelfcast.llm.tasks import Columns, add_columns, valid_text

UNDETERMINED = "und"

# Negative levels leave literals uncompressed, so size differences come only from dictionary matches.
_COMPRESSION_LEVEL = -1
_COMPRESSION_PARAMS = {
    "min_match": 5,
    "hash_log": 18,
    "window_log": 20,
    "write_content_size": False,
}
# Compress in independent blocks; otherwise a long text would mostly match itself rather than the dictionary.
_BLOCK_BYTES = 1024
_LETTER = r"\p{L}"
_SPACES = bytes.maketrans(string.whitespace.encode(), b" " * len(string.whitespace))
_IGNORED = (string.digits + string.punctuation).encode()


def learn_dictionaries(
    labelled: DataFrame,
    excerpts: int = 256,
    excerpt_chars: int = 1024,
    max_languages: int = 512,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from a sample of at most ``excerpts`` text excerpts.

    Texts are hashed to slots and each slot keeps the text with the smallest hash, so sampling runs map-side, is
    independent of partitioning, and counts duplicates once. Rows with a null language or no letters are
    ignored. More than ``max_languages`` distinct labels is treated as bad input and raises ``ValueError``.
    """
    texts = labelled.select(F.col("lang").cast("string"), valid_text().alias("text"))
    valid_rows = texts.where(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    start = (
        F.pmod("draw", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    candidates = valid_rows.withColumn("draw", F.xxhash64("text")).select(
        "lang",
        F.pmod(F.xxhash64("draw"), F.lit(excerpts)).alias("slot"),
        F.struct("draw", F.substring("text", start, excerpt_chars).alias("text")).alias(
            "excerpt"
        ),
    )
    selected = candidates.groupBy("lang", "slot").agg(
        F.min("excerpt")["text"].alias("text")
    )
    sample = sorted(selected.limit(max_languages * excerpts + 1).collect())

    excerpts_by_lang: dict[str, list[bytes]] = {}
    for row, excerpt in zip(
        sample, _normalise(pa.array([row.text for row in sample], pa.string()))
    ):
        excerpts_by_lang.setdefault(row.lang, []).append(excerpt)
    if len(excerpts_by_lang) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    return {language: b" ".join(texts) for language, texts in excerpts_by_lang.items()}


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.01
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns based on each row's full ``text``.

    ``score`` is the margin: the best language's relative reduction in compressed size over the runner-up.
    A no-dictionary baseline also counts as a runner-up, so text in an unknown language has no margin. Rows
    below ``min_margin`` are ``rejected`` but still report their best language, with ties broken
    alphabetically. If a text is null or has no letters, or there are no dictionaries, the row is labelled
    ``und`` with score 0 and rejected. Duplicate rows and other columns are preserved, except that existing
    columns with the output names are overwritten. Empty input gives empty output.
    """
    languages = sorted(dictionaries)
    labels = np.array([*languages, UNDETERMINED], object)

    def classify(texts: pa.Array) -> Columns:
        sizes = _compressed_sizes(
            _normalise(texts),
            [*(dictionaries[language] for language in languages), b""],
        )
        is_scorable = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        ) & bool(languages)
        best_idx = np.full(len(texts), len(languages))
        margins = np.zeros(len(texts))
        if is_scorable.any():
            language_sizes = sizes[is_scorable, :-1]
            best_idx[is_scorable] = language_sizes.argmin(axis=1)
            margins[is_scorable] = (
                1 - language_sizes.min(axis=1) / np.sort(sizes[is_scorable])[:, 1]
            )
        return labels[best_idx], margins, ~is_scorable | (margins < min_margin)

    return add_columns(
        docs, valid_text(), classify, "lang_pred string, score double, rejected boolean"
    )


def _normalise(texts: pa.Array) -> list[bytes]:
    """Lower-case texts and remove ASCII digits and punctuation, which carry little language signal."""
    return [
        text.translate(_SPACES, _IGNORED)
        for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    ]


def _compressed_sizes(texts: list[bytes], dictionaries: list[bytes]) -> np.ndarray:
    """Return compressed sizes in bytes, with one row per text and one column per dictionary."""
    blocks = [
        text[start : start + _BLOCK_BYTES]
        for text in texts
        for start in range(0, len(text), _BLOCK_BYTES)
    ]
    text_idx = counts_to_parent_indices(
        np.array([-(-len(text) // _BLOCK_BYTES) for text in texts])
    )
    sizes = np.empty((len(texts), len(dictionaries)))
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, **_COMPRESSION_PARAMS
    )
    for index, content in enumerate(dictionaries):
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compress = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        ).compress
        sizes[:, index] = np.bincount(
            text_idx, [len(compress(block)) for block in blocks], len(texts)
        )
    return sizes
