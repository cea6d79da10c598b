"""Token ids of a corpus as ORC files that can be read by stripe and searched by document.

Documents are range-partitioned and sorted by ``doc_id``, so each file covers a range of ids and
its stripe statistics prune most of a lookup; a Bloom filter on ``doc_id`` prunes the rest. ORC
stores the ids run-length encoded with as many bits as they need.

Each row holds its offset inside its file. Reading adds the token totals of the files before it,
one number for each file, which makes ``start`` the document's offset in the whole corpus.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from soundframe.llm.text import CACHE_WORDS, small_batches, utf8
from soundframe.session import fresh_path
from soundframe.sources.paths import table_path

END_ID = 2
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}
FILE_SCHEMA = "doc_id long, file int, start_in_file long, n_tokens long, ids array<int>"


LETTERS_THEN_MARKS = re.compile(rb"([a-z\x80-\xff]+)([!-&(-/:-@\[-`{-~][!-/:-@\[-`{-~]*)?")
# Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def plain_letters(part: bytes) -> bool:
    """Whether ``part``, without ASCII capitals, holds letters alone and normalisation leaves it unchanged.

    Other characters, such as a closing quote, form one unit with the punctuation after them.
    """
    if part.isascii():
        return part.isalpha()
    word = part.decode("utf-8")
    return word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word)


class WordTokens(dict):
    """Little-endian 32-bit ids of white-space separated pieces of text.

    Right for tokenizers that drop white space, split letters from punctuation and ignore case: the
    ids of a text are then those of its pieces, and each distinct piece is encoded once. Words of
    lower-case letters go straight to the tokenizer's model, as normalisation leaves them unchanged.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model

    def __missing__(self, piece: bytes) -> bytes:
        found = LETTERS_THEN_MARKS.fullmatch(piece)
        if found and found[2] and plain_letters(found[1]):
            ids = self[found[1]] + self[found[2]]
        else:
            if found and not found[2] and plain_letters(piece):
                chars = piece.decode("latin-1")
                new = [t.id for t in self.model.tokenize(chars if piece.isascii() else chars.translate(BYTE_CHARS))]
            else:
                new = self.tokenizer.encode(piece.decode("utf-8"), add_special_tokens=False).ids
            ids = array("I", new).tobytes()
        self[piece] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        # Special tokens are written in lower case; other texts share entries across cases.
        return b"".join(map(self.__getitem__, (text if b"<|" in text else text.lower()).split()))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write ``docs`` (``doc_id``, ``text``) to ``path`` in ascending ``doc_id`` order.

    Every document ends in ``end_id``; a missing or empty text is that id alone. Rows without
    ``doc_id`` come first, and repeated ids follow each other in the order of a hash of their text.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, file, start = WordTokens(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in small_batches(batches):
            ids = [words.encode(t) + end for t in utf8(batch.column("text"))]
            n = np.array([len(x) // 4 for x in ids], np.int64)
            bounds = np.r_[0, np.cumsum(n)]
            flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(n), file, np.int32)),
                    pa.array(start + bounds[:-1]),
                    pa.array(n),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), flat),
                ],
                ["doc_id", "file", "start_in_file", "n_tokens", "ids"],
            )
            start += int(bounds[-1])

    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .mapInArrow(encode, FILE_SCHEMA)
    )
    ordered.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)``; ``start`` counts the ids of all documents before it."""
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        rows.groupBy("file")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    )
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids"
    )


def ids_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers, instead of ``ids``."""
    others = [c for c in tokens.columns if c != "ids"]
    schema = tokens.select(others).withColumn("ids_crc32", F.lit(0).cast("long")).schema

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            flat = ids.values.to_numpy().astype("<i4", copy=False)
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), pa.array(sums, pa.int64())], [*others, "ids_crc32"]
            )

    return tokens.select(*others, "ids").mapInArrow(checksums, schema)


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids and return what the files hold about each of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = fresh_path(spark, "token-files")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return ids_checksums(read_token_files(spark, path))
