"""Byte-level BPE: texts to token ids and back to the same bytes."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_rows
from shelfwise.llm.storage import read

# The split pattern that belongs to the published rank files: contractions,
# letters, digits, other signs (each with a leading space), white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Long texts are encoded in pieces of about this many characters.
PIECE_CHARS = 1 << 16
# Every match of the pattern ends before white space that follows a visible
# character, so a text may be cut there without changing its tokens.
_SAFE_CUT = re.compile(r"(?<=[!-~])(?=[ \n])")

_encodings: dict[int, object] = {}


def rank_file_path(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> str:
    """A rank file in the given folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _encoding(rank_data: bytes):
    """The encoding of a rank file's content, built once per worker process."""
    import tiktoken

    key = hash(rank_data)
    if key not in _encodings:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_data.splitlines())}
        _encodings[key] = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _encodings[key]


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at safe boundaries into pieces of at least ``size`` characters."""
    at = 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size)
        if cut is None:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def encode(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Returns ``doc_id`` and ``ids``, the ids as little-endian unsigned 32-bit
    integers. A null or empty text has no ids. Repeated rows stay repeated.
    """
    with open(rank_path or rank_file_path(), "rb") as f:
        rank_data = f.read()

    def rows(parts):
        encoding = _encoding(rank_data)
        for part in parts:
            for doc_id, text in part:
                ids = [np.asarray(encoding.encode_ordinary(p), dtype="<u4").tobytes() for p in pieces(text or "")]
                yield doc_id, b"".join(ids)

    return map_rows(docs.select("doc_id", "text"), rows, "doc_id long, ids binary")


def decode(encoded: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the raw bytes that the ids stand for.

    Bytes, not text: a slice of ids may end inside a character.
    """
    with open(rank_path or rank_file_path(), "rb") as f:
        rank_data = f.read()

    def rows(parts):
        encoding = _encoding(rank_data)
        for part in parts:
            for doc_id, ids in part:
                numbers = np.frombuffer(ids or b"", dtype="<u4")
                runs = (numbers[i:i + PIECE_CHARS].tolist() for i in range(0, len(numbers), PIECE_CHARS))
                yield doc_id, ids, b"".join(map(encoding.decode_bytes, runs))

    return map_rows(encoded.select("doc_id", "ids"), rows, "doc_id long, ids binary, decoded binary")


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    coded = decode(encode(read(spark, data_dir, "documents", "doc_id", "text")))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
