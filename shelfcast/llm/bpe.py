"""Byte-level BPE encoding and decoding using a rank file in the tiktoken format.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value per text, the layout
that data loaders memory-map. Neither encoding nor decoding requires a shuffle.
"""

import base64
import os
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import to_list_array, counts_to_offsets
from shelfcast.llm.merges import BpeMerger
from shelfcast.llm.tasks import Columns, add_columns, unpack_column, valid_text

# Pre-tokenization pattern for the public 50k rank files. Each matched piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
ID_BYTES = 4

# Letters and numbers added after Unicode 16. The regex module recognizes them, but tiktoken treats them as symbols.
_RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT = "[" + regex.sub(r"\s*(\w+)\s*", r"\\x{\1}", _RECENT_CODE_POINTS) + "]"

_ENCODED = "token_ids binary, n_tokens long"
_DECODED = "decoded binary"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-rank mapping from ``path``, defaulting to ``RANK_FILE`` under ``$TOKENIZER_DIR``."""
    rank_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANK_FILE)
    entries = (line.split() for line in rank_path.read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` for each row's ``text``, without truncation or special tokens.

    Null and empty texts have no tokens. Among pairs of equal rank, the leftmost merges first. Duplicate
    rows and other columns of any type are preserved, and existing columns with the output names are
    replaced. Empty input produces empty output.
    """
    return add_columns(docs, valid_text(), _make_encoder(ranks, pattern), _ENCODED)


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    Null ``token_ids`` are treated as empty. A row with an out-of-vocabulary id decodes to null.
    """
    return add_columns(
        encoded_df, F.coalesce("token_ids", F.lit(b"")), _make_decoder(ranks), _DECODED
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode and then decode each text, using one Python worker per task instead of two."""
    encoder = _make_encoder(ranks, pattern)
    decoder = _make_decoder(ranks)

    def encode_and_decode(texts: pa.Array) -> Columns:
        token_ids, token_counts = encoder(texts)
        return token_ids, token_counts, *decoder(token_ids)

    return add_columns(docs, valid_text(), encode_and_decode, f"{_ENCODED}, {_DECODED}")


def _make_encoder(
    ranks: Mapping[bytes, int], pattern: str
) -> Callable[[pa.Array], Columns]:
    merger = BpeMerger(ranks)

    def encode_chunk(texts: pa.Array) -> Columns:
        pieces_by_text = _split(texts, pattern)
        pieces = pa.concat_arrays(pieces_by_text).dictionary_encode()
        ids_by_piece = merger.encode(pieces.dictionary).take(pieces.indices)
        offsets = ids_by_piece.offsets.to_numpy()[
            counts_to_offsets([len(text_pieces) for text_pieces in pieces_by_text])
        ]
        ids_by_text = np.split(
            ids_by_piece.flatten().to_numpy().astype("<u4"), offsets[1:-1]
        )
        return pa.array(
            [token_ids.tobytes() for token_ids in ids_by_text], pa.binary()
        ), np.diff(offsets)

    return encode_chunk


def _split(texts: pa.Array, pattern: str) -> list[pa.Array]:
    """Pre-tokenize each text, treating characters added after Unicode 16 as symbols to match tiktoken."""
    splitter = regex.compile(pattern)
    pieces_by_text = [
        pa.array(splitter.findall(text, concurrent=False), pa.string())
        for text in texts.to_pylist()
    ]
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, _RECENT)
    ).to_pylist():
        text = texts[index].as_py()
        masked = pc.replace_substring_regex(
            texts[index], _RECENT, "\N{REPLACEMENT CHARACTER}"
        ).as_py()
        pieces_by_text[index] = pa.array(
            [text[slice(*match.span())] for match in splitter.finditer(masked)],
            pa.string(),
        )
    return pieces_by_text


def _make_decoder(ranks: Mapping[bytes, int]) -> Callable[[pa.Array], Columns]:
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_rank) + 1
    vocabulary = pa.array(
        [tokens_by_rank.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode_chunk(packed_ids: pa.Array) -> Columns:
        tokens = vocabulary.take(
            np.minimum(unpack_column(packed_ids, np.dtype("<u4")), unknown_id)
        )
        return [
            pc.binary_join(
                to_list_array(
                    tokens, pc.binary_length(packed_ids).to_numpy() // ID_BYTES
                ),
                b"",
            )
        ]

    return decode_chunk
