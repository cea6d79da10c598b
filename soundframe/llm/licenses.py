"""Licence texts and notices in documents, found by comparing passages with licence templates.

A passage and a template are alike when the Dice coefficient of their word bigrams is high. Then most
bigrams of the template occur in the passage, so at least some of its rarest ones do. Only where these
occur is anything compared: the words that the template would cover there, wherever lines break, and
the line and the paragraph around them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from soundframe.llm.license_templates import license_templates
from soundframe.llm.text import small_batches, utf8
from soundframe.sources.paths import table_path

MIN_DICE = 0.8
NOTICE_BIGRAMS = 80  # up to this size a template's version numbers must occur in the passage

WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
PARAGRAPH = re.compile(rb"\n[ \t\r]*\n")
Pair = tuple[bytes, bytes]


def bigrams(words: list[bytes]) -> set[Pair]:
    """Distinct pairs of successive words."""
    return set(zip(words, words[1:], strict=False))


class Templates:
    def __init__(self, templates: list[tuple[str, str]], min_dice: float):
        self.min_dice = min_dice
        self.ratio = (2 - min_dice) / min_dice
        self.known: list[tuple[str, int, set[Pair], set[bytes], int]] = []
        self.rare: dict[Pair, list[tuple[int, int]]] = defaultdict(list)
        split = {(name, tuple(WORD.findall(text.lower().encode()))): None for name, text in templates}
        common = Counter(w for _, words in split for w in words)
        for number, (name, words) in enumerate(split):
            pairs = bigrams(list(words))
            missing = int(len(pairs) * (1 - 1 / self.ratio) + 1e-9)
            rare = sorted(pairs, key=lambda p: (common[p[0]] * common[p[1]], p))[: missing + 1 + len(pairs) // 6]
            numbers = {w for w in words if w.isdigit() and w != b"0"} if len(pairs) <= NOTICE_BIGRAMS else set()
            self.known.append((name, len(words), pairs, numbers, len(rare) - missing))
            places = {p: i for i, p in reversed(list(enumerate(zip(words, words[1:], strict=False))))}
            for pair in rare:
                self.rare[pair].append((number, places[pair]))
        self.firsts = {first for first, _ in self.rare}

    def search(self, text: bytes) -> list[tuple[int, str, float]]:
        """Line, name and Dice coefficient of all passages like a template.

        Where passages overlap, the one that shares most with its template counts, then the most similar.
        """
        lower = text.lower()
        words = WORD.findall(lower)
        hits = defaultdict(list)
        for i in [i for i, w in enumerate(words[:-1]) if w in self.firsts]:
            for number, place in self.rare.get((words[i], words[i + 1]), ()):
                hits[number].append((i, place))
        hits = {n: found for n, found in hits.items() if len({p for _, p in found}) >= self.known[n][4]}
        if not hits:
            return []
        starts = [m.start() for m in WORD.finditer(lower)]
        breaks = [i for i, byte in enumerate(lower) if byte == 10]
        lines = [0, *(bisect_left(starts, b) for b in breaks), len(words)]
        paragraphs = [0, *(bisect_left(starts, m.start()) for m in PARAGRAPH.finditer(lower)), len(words)]
        sets: dict[tuple[int, int], set[Pair]] = {}
        found = []
        for number, places in hits.items():
            name, size, pairs, numbers, _ = self.known[number]
            # Starts that differ by little, for a long template, cover the same passage: the most frequent one stands for them.
            begins = Counter(i - place for i, place in places)
            spans = {b // (1 + size // 20): (max(0, b), min(len(words), b + size)) for b in sorted(begins, key=lambda b: (begins[b], b))}
            around = {(b[k - 1], b[k]) for b in (lines, paragraphs) for i, _ in places for k in [bisect_right(b, i)]}
            for start, end in {*spans.values(), *around}:
                if (end - start - 1) * self.ratio < len(pairs) - 1e-9:
                    continue
                if (start, end) not in sets:
                    sets[start, end] = bigrams(words[start:end])
                passage = sets[start, end]
                if len(passage) > len(pairs) * self.ratio + 1e-9:
                    continue
                shared = len(passage & pairs)
                dice = 2 * shared / (len(passage) + len(pairs))
                if dice >= self.min_dice and numbers.issubset(words[start:end]):
                    found.append((-shared, -dice, start, end, name))
        kept: list[tuple[int, int, str, float]] = []
        for _, dice, start, end, name in sorted(found):
            at = bisect_left(kept, (start,))
            if (at == len(kept) or kept[at][0] >= end) and (not at or kept[at - 1][1] <= start):
                kept.insert(at, (start, end, name, -dice))
        return [(bisect_left(breaks, starts[start]), name, dice) for start, _, name, dice in kept]


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """``(doc_id, line, license, dice)`` for every passage that is like a template.

    ``line`` is the passage's first line, from 0. Texts that are missing or empty hold none, and
    repeated rows each give their own results.
    """
    wanted = license_templates() if templates is None else templates

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(wanted, min_dice)
        for batch in small_batches(batches):
            rows = [
                (doc_id, *found)
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")), strict=True)
                for found in known.search(text)
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.string(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["doc_id", "line", "license", "dice"]
            )

    return docs.select("doc_id", "text").mapInArrow(search, "doc_id long, line long, license string, dice double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return license_notices(spark.read.parquet(table_path(tables_dir, "documents")))
