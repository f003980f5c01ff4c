"""Token ids of whole documents, stored in entropy-coded files in document order."""

from __future__ import annotations

import json
import re
import sys
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.memo import Memo
from ledgerflow.llm.ordering import run_offsets
from ledgerflow.llm.rans import SharedTable
from ledgerflow.session import bound_batches, scratch_path

#: Ids of one block; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
#: The split pattern of byte-level BPE: merges stay within its pieces.
PIECES = regex.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space to Python's ``re`` but not to the tokenizer.
ODD_SPACES = r"[\x1c-\x1f]"
#: Characters that ``common_pieces`` does not know.
RARE = r"[\U00010000-\U0010ffff]"
#: Byte-level BPE writes bytes without a printable character as the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
LETTERS = iter(range(256, 512))
BYTE_LETTERS = "".join([chr(b if b in PRINTABLE else next(LETTERS)) for b in range(256)])


def common_class(name: str) -> str:
    """The characters of a Unicode property below U+10000, as ranges for a character class."""
    runs = regex.findall(rf"\p{{{name}}}+", "".join(map(chr, range(1 << 16))))
    return "".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in runs)


@cache
def common_pieces() -> re.Pattern:
    """``PIECES`` for texts without rare characters and odd spaces; ``re`` takes half the time of ``regex``."""
    letters, numbers = common_class("L"), common_class("N")
    return re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{numbers}]+| ?[^\s{letters}{numbers}]+|\s+(?!\S)|\s+")


def id_type(definition: str) -> str:
    """Two bytes an id where the vocabulary allows it, else four; little-endian."""
    parts = json.loads(definition)
    added = [t["id"] for t in parts.get("added_tokens", [])]
    return "<u2" if max(len(parts["model"]["vocab"]), *added, 0) < 1 << 16 else "<u4"


class TextEncoder:
    """Ids of whole texts as packed integers of the vocabulary's ``id_type``.

    Byte-level BPE cuts a text by its split pattern and merges within each piece, so
    repeated pieces are remembered. Other tokenizers, and texts that hold an added
    token or odd separators, are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (parts["model"]["type"] == "BPE" and not parts.get("normalizer")
                        and not parts["model"].get("dropout") and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split.get("add_prefix_space", True))
        added = [re.escape(t["content"]) for t in parts.get("added_tokens", [])]
        self.special = re.compile("|".join([ODD_SPACES, *added]))
        self.uncommon = re.compile("|".join([RARE, ODD_SPACES, *added]))
        self.find_common = common_pieces().findall
        self.type = id_type(definition)
        self.model = self.tokenizer.model
        self.pieces = Memo(self.encode_piece, limit=800_000)

    def packed(self, ids: list[int]) -> bytes:
        found = array("H" if self.type == "<u2" else "I", ids)
        if sys.byteorder == "big":
            found.byteswap()
        return found.tobytes()

    def encode_whole(self, text: str) -> bytes:
        return self.packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_piece(self, piece: str) -> bytes:
        """One piece of the split pattern, straight from the tokenizer's model."""
        letters, _ = charmap_decode(piece.encode(), "strict", BYTE_LETTERS)
        return self.packed([t.id for t in self.model.tokenize(letters)])

    def encode(self, text: str) -> bytes:
        find = self.find_common
        if not self.by_piece or self.uncommon.search(text):
            if not self.by_piece or self.special.search(text):
                return self.encode_whole(text)
            find = PIECES.findall
        return b"".join(map(self.pieces.__getitem__, find(text)))


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> TextEncoder:
    """One encoder for all tasks of a worker process."""
    return TextEncoder(definition)


@lru_cache(maxsize=1)
def table_of(ids: bytes, counts: bytes) -> SharedTable:
    return SharedTable(np.frombuffer(ids, "<u4"), np.frombuffer(counts, "<i8"))


def tokenizer_file_text(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, tokenizer_file: str, end_id: int | None = None):
    """A column function: text to its packed ids; null counts as empty.

    ``end_id`` is appended to every text if given.
    """
    bound_batches(spark)
    definition = spark.sparkContext.broadcast(tokenizer_file_text(tokenizer_file))
    end = b"" if end_id is None else np.array([end_id], id_type(definition.value)).tobytes()

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_of(definition.value)
        for texts in batches:
            yield pa.array([encoder.encode(t or "") + end for t in texts.to_pylist()], pa.binary())

    return encode


def count_ids(packed: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs in the packed ``ids``: at most one row per vocabulary entry."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = np.frombuffer(b"".join(batch.column(0).to_pylist()), kind)
            found = np.bincount(ids, minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["id", "count"])

    return packed.select("ids").mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the ids in ascending doc_id order.

    ``path/blocks`` holds files of blocks: ids of consecutive documents, coded with
    the table in ``path/frequencies``, which counts all ids of all documents. A null text is
    empty and gets only the end id; a null doc_id sorts first; repeated doc_ids are all
    kept; an empty table gives files without blocks.
    """
    spark = docs.sparkSession
    kind = id_type(tokenizer_file_text(tokenizer_file))
    width = np.dtype(kind).itemsize
    packed_path = scratch_path(spark, "token-ids")
    (docs.select("doc_id", token_ids(spark, tokenizer_file, end_id)("text").alias("ids"))
     .write.option("compression", "zstd").parquet(packed_path))
    packed = spark.read.parquet(packed_path)
    count_ids(packed, kind).coalesce(1).write.parquet(f"{path}/frequencies")
    table = shared_table(spark, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = table_of(*table.value)
        doc_ids, texts, held, first = [], [], 0, 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), kind)
            return pa.RecordBatch.from_pydict({
                "run": [run], "first": [first], "n_ids": [len(ids)], "doc_ids": [doc_ids],
                "lengths": [[len(t) // width for t in texts]], "payload": [coder.encode(ids)]}, schema)

        for batch in batches:
            for run, doc_id, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if texts and held + len(ids) // width > BLOCK_IDS:
                    yield block()
                    first, doc_ids, texts, held = first + held, [], [], 0
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // width
        if texts:
            yield block()

    schema = pa.schema([("run", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("payload", pa.binary())])
    (packed.repartitionByRange("doc_id", F.crc32("ids")).sortWithinPartitions("doc_id", "ids")
     .select(F.spark_partition_id().alias("run"), F.col("doc_id").cast("long"), "ids")
     .mapInArrow(encode, "run int, first long, n_ids long, doc_ids array<long>, lengths array<long>, payload binary")
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def shared_table(spark: SparkSession, path: str):
    """The stored frequencies as a broadcast: two arrays no longer than the vocabulary."""
    rows = spark.read.parquet(f"{path}/frequencies").toArrow()
    return spark.sparkContext.broadcast((rows["id"].to_numpy().astype("<u4").tobytes(),
                                         rows["count"].to_numpy().astype("<i8").tobytes()))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the token files: doc_id, start (ids of all documents before it) and ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    table = shared_table(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    offsets = run_offsets(blocks, F.col("n_ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = table_of(*table.value)
        for batch in batches:
            for start, doc_ids, lengths, payload in zip(*(c for c in batch.columns)):
                ids, ends = coder.decode(payload.as_py()).tobytes(), 4 * np.cumsum(lengths.values.to_numpy())
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(start.as_py() + starts // 4, pa.int64()),
                     pa.array([ids[a:b] for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])

    # One row per file run: small enough to broadcast at any input size.
    return (blocks.join(F.broadcast(offsets), "run")
            .select((F.col("before") + F.col("first")).alias("start"), "doc_ids", "lengths", "payload")
            .mapInArrow(decode, "doc_id long, start long, ids binary"))
