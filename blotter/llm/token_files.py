"""Token-ID files: a corpus as frequency-ranked ids in a byte-aligned variable-length coding.

A file set is a Parquet table of blocks in corpus order.  A block holds the
ids of consecutive documents in two binary columns.  ``control`` has two bits
per id, four ids to a byte, that tell how many bytes the id takes (one to
four); ``data`` has those bytes, lowest first.  Keeping the lengths apart lets
numpy decode a block with table lookups instead of a loop.  What is coded is
the rank of the id by corpus frequency, so that the 256 most frequent ids take
one byte.  The ranks are stored beside the blocks.
"""

from __future__ import annotations

import os
import string
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blotter.llm.runtime import checkpointed, new_path, small_side
from blotter.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
END_ID = 1

# Ids of a block after which the next document starts a new one.
BLOCK_IDS = 1 << 20

# Distinct words whose ids a Python worker remembers.
CACHED_WORDS = 700_000

# Byte-level tokenizers write each byte as one letter: visible Latin-1 characters stand for themselves, the other
# bytes in turn for the characters from 256 on.
_VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {byte: 256 + k for k, byte in enumerate(sorted({*range(256)} - _VISIBLE))}

PUNCTUATION = string.punctuation.encode()

_encoders: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes texts word by word and remembers the ids of each word.

    It fits byte-level tokenizers that ignore case and split at white space and
    between letters and other characters; then the ids of a text are those of
    its words in a row.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # Two bytes for each id if the vocabulary allows it, else four.
        self.dtype = "<u2" if max(self.tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        # Words seen lately, and those before them.
        self.known: dict[bytes, bytes] = {}
        self.earlier: dict[bytes, bytes] = {}

    @classmethod
    def of_worker(cls, path: str) -> WordEncoder:
        """The encoder that all tasks of this Python process share."""
        if path not in _encoders:
            _encoders[path] = cls(path)
        return _encoders[path]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as integers of type ``dtype``."""
        raw = (text or "").encode()
        # Names of special tokens, such as <|endoftext|>, depend on case.  So do letters before a combining mark
        # (U+0300 to U+036F): the tokenizer composes them first, and some pairs compose only in small letters.
        kept = b"<|" in raw or b"\xcc" in raw or b"\xcd" in raw
        words = raw.split() if kept else raw.lower().split()
        if len(self.known) > CACHED_WORDS // 2:
            # Words that are not used again until the next time are forgotten then.
            self.known, self.earlier = {}, self.known
        ids = list(map(self.known.get, words))
        at = 0
        for _ in range(ids.count(None)):
            at = ids.index(None, at)
            ids[at] = self._learn(words[at])
        return b"".join(ids)

    def _learn(self, word: bytes) -> bytes:
        if word not in self.known:
            self.known[word] = self.earlier.get(word) or self._ids(word)
        return self.known[word]

    def _ids(self, word: bytes) -> bytes:
        text = word.decode()
        core = word.rstrip(PUNCTUATION)
        last = text[:len(text) - len(word) + len(core)][-1:]
        if len(core) < len(word) and last.lower()[-1:].isalnum() and b"<|" not in word:
            # Punctuation after a letter or digit is split off; a few capitals end in a mark as small letters.
            return self._learn(core) + self._learn(word[len(core):])
        if text.isalpha() and text == text.lower() == unicodedata.normalize("NFC", text):
            # Nothing splits or changes a run of small letters, so it can go to the merges at once.
            letters = text if text.isascii() else word.decode("latin-1").translate(_BYTE_LETTERS)
            ids = [token.id for token in self.tokenizer.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}{'H' if self.dtype == '<u2' else 'I'}", *ids)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of a run of unsigned 32-bit integers."""
    sizes = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < sizes[:, None]]
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = sizes - 1
    return (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8).tobytes(), data.tobytes()


# For each control byte the sizes of its four integers, and for each size the bits that belong to the integer.
_SIZES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1
_BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers behind control and data bytes."""
    sizes = _SIZES[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    at_each_byte = np.ndarray(len(data), "<u4", data + bytes(3), strides=(1,))
    return at_each_byte[starts] & _BITS[sizes]


def encoded(documents: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` (integers of the encoder's ``dtype``, ``end_id`` last) of every row."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of_worker(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            ids = [encoder.encode(text.as_py()) + end for text in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary())],
                                  ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(of_batches, "doc_id long, ids binary")


def frequency_ranks(ids: DataFrame, dtype: str) -> np.ndarray:
    """The distinct ids of all rows, the most frequent first, equal counts by id; as many as the vocabulary has."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            # Many rows at once, as each count goes over the whole vocabulary.
            rows = np.frombuffer(b"".join(batch.column("ids").to_pylist()), dtype)
            for at in range(0, len(rows), BLOCK_IDS):
                found = np.bincount(rows[at:at + BLOCK_IDS], minlength=len(counts))
                found[:len(counts)] += counts
                counts = found
        used = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(used), pa.array(counts[used])], ["id", "n"])

    counted = ids.select("ids").mapInArrow(of_batches, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([row.id for row in sorted(counted.collect(), key=lambda row: (-row.n, row.id))], np.uint32)


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Encode all rows and write them below ``path`` in ascending order of ``doc_id``.

    Null ids come first.  Rows that share a ``doc_id`` are all kept, in an
    order set by their ids.  A null or empty text has the end id alone.
    """
    spark = documents.sparkSession
    unordered = f"{path}/unordered"
    encoded(documents, tokenizer, end_id).write.option("compression", "zstd").parquet(unordered)
    ids = spark.read.parquet(unordered)
    dtype = WordEncoder.of_worker(tokenizer).dtype
    by_rank = frequency_ranks(ids, dtype)
    spark.createDataFrame(pa.table({"rank": np.arange(len(by_rank)), "id": by_rank.astype(np.int64)})
                          ).coalesce(1).write.parquet(f"{path}/ranks")
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))

    def block(number: int, names: list, rows: list[np.ndarray]) -> pa.RecordBatch:
        control, data = pack(ranks[np.concatenate(rows)])
        return pa.RecordBatch.from_pylist([{
            "part": TaskContext.get().partitionId(), "block": number, "doc_ids": names,
            "sizes": [len(row) for row in rows], "control": control, "data": data}], schema=BLOCK_SCHEMA)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, names, rows = 0, 0, [], []
        for batch in batches:
            for name, row in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                names.append(name)
                rows.append(np.frombuffer(row.as_py(), dtype))
                held += len(rows[-1])
                if held >= BLOCK_IDS:
                    yield block(number, names, rows)
                    number, held, names, rows = number + 1, 0, [], []
        if rows:
            yield block(number, names, rows)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")]
    (ids.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(of_batches, "part int, block int, doc_ids array<long>, sizes array<long>, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/blocks"))


BLOCK_SCHEMA = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                          ("sizes", pa.list_(pa.int64())), ("control", pa.binary()), ("data", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What the files below ``path`` hold of each document, from decoding every block.

    Returns ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian
    32-bit integers.
    """
    ids = np.array([row.id for row in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], "<u4")
    blocks = spark.read.parquet(f"{path}/blocks")
    length = F.aggregate("sizes", F.lit(0).cast("long"), lambda total, size: total + size)
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = checkpointed(
        blocks.select("part", "block", F.coalesce(F.sum(length).over(before), F.lit(0)).alias("start")))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = np.cumsum(row["sizes"])
                found = ids[unpack(row["control"], row["data"], int(ends[-1]))]
                sums = [zlib.crc32(found[end - size:end]) for end, size in zip(ends, row["sizes"])]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - row["sizes"]),
                     pa.array(row["sizes"], pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(small_side(starts), ["part", "block"]).mapInArrow(
        of_batches, "doc_id long, start long, n_tokens long, ids_crc32 long")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of a folder as token files and read back where each document lies."""
    path = new_path(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), default_tokenizer(), path)
    return read_token_files(spark, path)
