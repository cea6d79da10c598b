"""Removal of lines that other documents already hold, carried out on hashes.

Only a 128-bit hash, the document and the line number of each line travel. The hashes are
range-partitioned and sorted by document and position, so the first occurrence of a line streams
past before all later ones. What comes back is a compressed bitmap per document: one 64-bit word
for every 64 lines of which at least one goes.

A very frequent line would fill one task. Documents are therefore dealt into blocks; first
occurrences are found inside each block, and only those meet in a second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soundframe.sources.paths import table_path

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_KEY_CHARS = 10


def text_lines() -> Column:
    return F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)


def text_print() -> Column:
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    key = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.length(key) == F.octet_length(key)
    return F.when(ascii_only, F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))


def _first_doc(*keys: str) -> Column:
    return F.first("doc_id").over(Window.partitionBy(*keys).orderBy("doc_id", "pos").rowsBetween(Window.unboundedPreceding, 0))


def dropped_line_bitmaps(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``(doc_id, text_print, dropped)`` for documents that lose lines; bit i of word w stands for line 64 w + i.

    ``text_print`` tells rows apart that share a ``doc_id`` but not a text. Such rows count as one
    document. Rows without ``doc_id`` neither lose lines nor make others lose them.
    """
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (
        docs.where(F.col("doc_id").isNotNull())
        # A step of its own, or the whole text would be hashed again for each of its lines.
        .select("doc_id", "text", text_print().alias("text_print"))
        .select("doc_id", "text_print", F.posexplode(F.transform(text_lines(), line_key)).alias("pos", "key"))
        .where(F.length("key") >= min_key_chars)
        .select(
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
            F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"),
            "doc_id",
            "text_print",
            "pos",
        )
    )
    in_block = lines.repartitionByRange("h1", "block").withColumn("first_doc", _first_doc("h1", "h2", "block"))
    later = F.col("doc_id") > F.col("first_doc")
    overall = (
        in_block.where(~later).drop("first_doc").repartitionByRange("h1").withColumn("first_doc", _first_doc("h1", "h2"))
    )
    spots = ["doc_id", "text_print", "pos"]
    return (
        in_block.where(later).select(spots).unionAll(overall.where(later).select(spots))
        .groupBy("doc_id", "text_print", (F.col("pos") / 64).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
        .groupBy("doc_id", "text_print")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))
    )


def remove_repeated_lines(docs: DataFrame, min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` with the kept lines as ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A key of at least ``min_key_chars`` characters found in several documents stays only in the one
    with the smallest ``doc_id``, there on all its lines. A missing or empty text is one empty line;
    a text that loses all its lines becomes empty.
    """
    found = dropped_line_bitmaps(docs, min_key_chars).select(
        F.col("doc_id").alias("_id"), F.col("text_print").alias("_print"), F.col("dropped").alias("_dropped")
    )
    bit = "shiftright(coalesce(_dropped[cast(i / 64 as int)], 0L), i % 64) & 1L"
    kept = F.expr(f"filter(_lines, (line, i) -> ({bit}) = 0L)")
    joined = docs.join(found, (F.col("doc_id") == F.col("_id")) & (text_print() == F.col("_print")), "left")
    return (
        joined.withColumn("_lines", text_lines())
        .withColumn("_kept", F.when(F.col("_dropped").isNull(), F.col("_lines")).otherwise(kept))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", (F.size("_lines") - F.size("_kept")).cast("long"))
        .withColumn("text", F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(F.array_join("_kept", "\n")))
        .select(*docs.columns, "n_lines", "n_dropped")
    )


def deduplicated_line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its line count, how many lines it loses, and the SHA-256 of what stays."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"),
    )
