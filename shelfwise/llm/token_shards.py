"""Token ids of a corpus in shards with constant-time access by document.

A shard is one row of a Parquet table: the raw ids of consecutive documents
as unsigned integers, and an index over them. The index is a minimal perfect
hash of the document ids: it maps each id to its own slot, and a slot holds a
fingerprint of the id, so that ids which are not in the shard are recognised,
with the place and length of the document in the payload. No ids are stored
for lookups; the list of ids beside it only serves reading a whole shard.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.arrow import map_rows
from shelfwise.llm.storage import read
from shelfwise.llm.words import mix
from shelfwise.session import work_dir

SHARD_TOKENS = 1 << 20
END_ID = 1
SHARD = ("shard long, first_doc long, last_doc long, n_tokens long, payload binary, doc_ids binary, "
         "levels array<int>, bits binary, before binary, fingerprints binary, places binary, lengths binary")

# Encodings of words met before are kept, up to this many of them.
CACHED_WORDS = 400_000
_CACHED_LENGTH = 40
# New words of letters alone are encoded this many at a time.
_WORDS_AT_ONCE = 200
_SIGNS = string.punctuation.encode()


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space.

    Such a tokenizer never joins signs across white space, so a text's ids are
    those of its words in order, and each new word is encoded once.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the cores already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.ignores_case = self._encode(["A"])[0].ids == self._encode(["a"])[0].ids
        self.known: dict[bytes, bytes] = {b"": b""}

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _words(self, text: str | None) -> list[bytes]:
        data = (text or "").encode()
        # With a combining accent (U+0300 to U+037F, first byte CC or CD), a small
        # letter may form one character where the capital does not.
        if self.ignores_case and b"\xcc" not in data and b"\xcd" not in data:
            data = data.lower()
        return data.split()

    def _encode_words(self, words: set[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each word with its ids. Words of letters alone share a call: each
        gives one id that ends a word, which tells them apart."""
        letters, others = [], []
        for word in words:
            text = word.decode()
            (letters if text.isalpha() else others).append(text)
        runs = [letters[i:i + _WORDS_AT_ONCE] for i in range(0, len(letters), _WORDS_AT_ONCE)]
        for run, encoding in zip(runs, self._encode([" ".join(run) for run in runs])):
            ids = np.asarray(encoding.ids, dtype="<u2")
            ends = (2 * np.flatnonzero(self.ends_word[ids]) + 2).tolist()
            if len(ends) != len(run):  # a letter that the tokenizer takes for a sign
                others += run
                continue
            data = ids.tobytes()
            yield from ((word.encode(), data[a:b]) for word, a, b in zip(run, [0, *ends], ends))
        for word, encoding in zip(others, self._encode(others)):
            yield word.encode(), np.asarray(encoding.ids, dtype="<u2").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 16-bit integers."""
        split = [self._words(text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {b"": b""}
        known = self.known
        new = set().union(*split).difference(known)
        # The tokenizer always cuts between a letter and a sign after it.
        stems = {word: stem for word in new if (stem := word.rstrip(_SIGNS)) != word and stem[-1:].isalpha()}
        parts = new.difference(stems).union(stems.values(), (word[len(stem):] for word, stem in stems.items()))
        known.update(self._encode_words(parts.difference(known)))
        known.update([(word, known[stem] + known[word[len(stem):]]) for word, stem in stems.items()])
        encoded = [b"".join(map(known.__getitem__, words)) for words in split]
        for word in [w for w in new | parts if len(w) > _CACHED_LENGTH]:
            del known[word]
        return encoded


_encoders: dict[int, WordEncoder] = {}


def encode_texts(texts: list[str | None], definition: str) -> list[bytes]:
    """Ids of each text as little-endian unsigned 16-bit integers, by a
    tokenizer built once per worker process."""
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key].encode(texts)


def _keys(doc_ids: np.ndarray, copies: np.ndarray) -> np.ndarray:
    return mix(doc_ids.astype(np.int64).view(np.uint64) + copies.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))


def perfect_hash(keys: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash of distinct keys: level sizes, bits in words of 64, and bits set before each word.

    Each level sets the bit of every key that has its place to itself and
    passes the others on. A key's slot is the number of bits set before its own.
    """
    sizes, levels = [], []
    while len(keys):
        size = len(keys) * 3 // 2 + 8
        at = mix(keys + np.uint64(len(sizes))) % np.uint64(size)
        alone = np.bincount(at.astype(np.int64), minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        keys = keys[~alone[at]]
    packed = np.packbits(np.concatenate(levels), bitorder="little").tobytes() if levels else b""
    words = np.frombuffer(packed.ljust(-(-len(packed) // 8) * 8, b"\0"), dtype="<u8")
    counts = np.bitwise_count(words).astype("<i4")
    return sizes, words, np.cumsum(counts, dtype="<i4") - counts


def slots(keys: np.ndarray, sizes: list[int], words: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 for some of the keys that were never stored.

    Looks at one word for each level, however many keys are stored.
    """
    found, start = np.full(len(keys), -1), 0
    for level, size in enumerate(sizes):
        at = np.uint64(start) + mix(keys + np.uint64(level)) % np.uint64(size)
        word, bit = (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63))
        here = (found < 0) & (words[word] & bit != 0)
        found[here] = before[word[here]] + np.bitwise_count(words[word[here]] & (bit[here] - np.uint64(1)))
        start += size
    return found


def _shard(number: int, doc_ids: list[int], copies: list[int], encoded: list[bytes]) -> tuple:
    ids = np.asarray(doc_ids, dtype="<i8")
    keys = _keys(ids, np.asarray(copies))
    sizes, words, before = perfect_hash(keys)
    slot = slots(keys, sizes, words, before)
    lengths = np.asarray([len(e) // 2 for e in encoded], dtype="<i8")
    by_slot = np.argsort(slot)
    places = np.cumsum(lengths) - lengths
    return (number, doc_ids[0], doc_ids[-1], int(lengths.sum()), b"".join(encoded), ids.tobytes(), sizes,
            words.tobytes(), before.tobytes(), (keys[by_slot] >> np.uint64(32)).astype("<u4").tobytes(),
            places[by_slot].astype("<i8").tobytes(), lengths[by_slot].tobytes())


def look_up(shard, doc_ids: np.ndarray, copies: np.ndarray | None = None) -> list[np.ndarray | None]:
    """Ids of the documents asked for, None for those not in the shard."""
    keys = _keys(doc_ids, np.zeros(len(doc_ids)) if copies is None else copies)
    slot = slots(keys, shard["levels"], np.frombuffer(shard["bits"], dtype="<u8"), np.frombuffer(shard["before"], dtype="<i4"))
    payload = np.frombuffer(shard["payload"], dtype="<u2")
    fingerprints = np.frombuffer(shard["fingerprints"], dtype="<u4")
    places, lengths = (np.frombuffer(shard[c], dtype="<i8") for c in ("places", "lengths"))
    known = (slot >= 0) & (fingerprints[slot] == (keys >> np.uint64(32)).astype("<u4"))
    return [payload[places[s]:places[s] + lengths[s]] if ok else None for s, ok in zip(slot, known)]


def write_shards(docs: DataFrame, path: str, tokenizer_path: str | None = None, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text, end it with id 1 and write shards to ``path``.

    Documents are stored in ascending ``doc_id`` order. A null or empty text
    is stored as its end id alone. Rows that repeat a ``doc_id`` are all kept,
    ordered by text, and looked up by their copy number in the shard. Rows without a
    ``doc_id`` have no key and are left out.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        definition = f.read()
    end = np.asarray([END_ID], dtype="<u2").tobytes()

    def rows(parts: Iterator[list[tuple]]) -> Iterator[tuple]:
        ids, copies, encoded, size, last = [], [], [], 0, None
        number = TaskContext.get().partitionId() << 32  # numbers ascend with doc_id
        for part in parts:
            for (doc_id, _), tokens in zip(part, encode_texts([t for _, t in part], definition)):
                if ids and size >= shard_tokens:
                    yield _shard(number, ids, copies, encoded)
                    number += 1
                    ids, copies, encoded, size, last = [], [], [], 0, None
                last = (doc_id, last[1] + 1) if last and last[0] == doc_id else (doc_id, 0)
                ids.append(doc_id)
                copies.append(last[1])
                encoded.append(tokens + end)
                size += len(tokens) // 2 + 1
        if ids:
            yield _shard(number, ids, copies, encoded)

    ordered = (docs.select("doc_id", "text").where("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    map_rows(ordered, rows, SHARD).write.parquet(path)


def read_documents(spark: SparkSession, path: str, doc_ids: Iterable[int]) -> DataFrame:
    """``doc_id, ids`` of a few documents, reading only the shards that hold them."""
    wanted = sorted(set(doc_ids))
    holds = reduce(lambda a, b: a | b, [(F.col("first_doc") <= k) & (F.col("last_doc") >= k) for k in wanted], F.lit(False))
    columns = ["payload", "levels", "bits", "before", "fingerprints", "places", "lengths"]

    def rows(parts):
        for part in parts:
            for values in part:
                for doc_id, ids in zip(wanted, look_up(dict(zip(columns, values)), np.asarray(wanted))):
                    if ids is not None:
                        yield doc_id, ids.tolist()

    return map_rows(spark.read.parquet(path).where(holds).select(*columns), rows, "doc_id long, ids array<int>", at_once=1)


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the whole sequence of ids, with a checksum.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is taken
    over the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    # One row per shard: a few bytes for every million ids.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.select("shard", "n_tokens")
              .withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))).drop("n_tokens"))
    columns = ["payload", "levels", "bits", "before", "fingerprints", "places", "lengths"]

    def rows(parts):
        for part in parts:
            for shard, doc_ids, *values in part:
                ids = np.frombuffer(doc_ids, dtype="<i8")
                repeat = np.concatenate([[False], ids[1:] == ids[:-1]])
                copies = np.arange(len(ids)) - np.maximum.accumulate(np.where(repeat, 0, np.arange(len(ids))))
                start = 0
                for doc_id, found in zip(ids.tolist(), look_up(dict(zip(columns, values)), ids, copies)):
                    yield shard, start, doc_id, len(found), zlib.crc32(found.astype("<u4").tobytes())
                    start += len(found)

    found = map_rows(shards.select("shard", "doc_ids", *columns), rows,
                     "shard long, place long, doc_id long, n_tokens long, ids_crc32 long", at_once=1)
    return (found.join(starts, "shard")
            .select("doc_id", (F.col("base") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))


def token_shard_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents into shards, read them back and report each document."""
    path = work_dir(spark, "llm", "token_shards", fresh=True)
    write_shards(read(spark, data_dir, "documents", "doc_id", "text"), path)
    return scan_documents(spark, path)
