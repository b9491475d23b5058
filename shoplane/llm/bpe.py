"""Byte-level BPE encoding and decoding with a rank file and the tiktoken library.

Texts of any length are encoded whole.  Long ones are first cut where no match
of the split pattern can reach across: before white space that follows a
letter or digit, since matches hold white space only at their start.  Very long
runs of white space, which the split pattern cannot take, are cut out and
encoded as the one match that they are.  Decoding works on raw bytes, so ids
that end inside a character decode without loss.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How texts are split before merging, as the rank files expect it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 1 << 15
OUTPUT_BYTES = 4 << 20

_SAFE_CUT = re.compile(r"(?<=[^\W_])[ \n]")
#: The characters of the split pattern's ``\s``; Python's own ``\s`` has a few more.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % PIECE_CHARS)


@lru_cache(maxsize=4)
def encoding(rank_file: bytes, split_pattern: str = SPLIT_PATTERN):
    """The tiktoken encoding of a rank file's content, without special tokens."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
    return tiktoken.Encoding("corpus", pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut ``text`` into pieces of at least ``size`` characters whose encodings join to that of the whole."""
    start = 0
    while len(text) - start > size and (cut := _SAFE_CUT.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(rank_file: bytes, text: str) -> np.ndarray:
    encoder, parts, start = encoding(rank_file), [], 0
    for space in _LONG_SPACE.finditer(text):
        # The last character belongs to the word after it, if there is one.
        end = space.end() - (space.end() < len(text))
        parts += [encoder.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[start : space.start()])]
        parts.append(encoding(rank_file, r"\s+").encode_to_numpy(text[space.start() : end], disallowed_special=()))
        start = end
    parts += [encoder.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text[start:])]
    return (parts[0] if len(parts) == 1 else np.concatenate(parts)).astype("<u4", copy=False)


def encode_and_decode(df: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns the id column, ``n_tokens``, ``token_ids`` (little-endian unsigned
    32-bit integers) and ``decoded`` (bytes).  A null text counts as empty and
    gives no tokens.  Other columns of ``df`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(rank_file)
        for batch in batches:
            first, held, rows = 0, 0, []
            for i, text in enumerate(batch.column(1)):
                ids = encode_text(rank_file, text.as_py() or "")
                rows.append((len(ids), ids.tobytes(), encoder.decode_bytes(ids.tolist())))
                held += len(rows[-1][1]) + len(rows[-1][2])
                if held > OUTPUT_BYTES or i == batch.num_rows - 1:
                    counts, codes, decoded = zip(*rows, strict=True)
                    yield pa.record_batch(
                        [batch.column(0).slice(first, len(rows)), pa.array(counts, pa.int64()), pa.array(codes, pa.binary()), pa.array(decoded, pa.binary())],
                        ["id", "n_tokens", "token_ids", "decoded"],
                    )
                    first, held, rows = i + 1, 0, []

    kind = df.schema[id_col].dataType.simpleString()
    out = df.select(id_col, text_col).mapInArrow(encode, f"id {kind}, n_tokens bigint, token_ids binary, decoded binary")
    return out.withColumnRenamed("id", id_col)
