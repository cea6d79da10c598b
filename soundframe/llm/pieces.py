"""SentencePiece encoding by streaming Viterbi search, and decoding.

The best segmentation of a text is the one whose pieces have the highest summed log probability.
The search moves through the text once. As soon as all paths that can still win run through one
boundary, everything before it is decided: its ids are committed and its state is dropped. So a
text of any length needs only the state since its last such boundary.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from soundframe.llm.text import CACHE_WORDS, small_batches
from soundframe.sources.paths import table_path

SPACE = "▁"
BYTE_PENALTY = 10.0  # a byte is this much less likely than the rarest piece


class PieceEncoder:
    """Encodes with the pieces of a SentencePiece model.

    A unigram model brings log probabilities. The scores of a merge model are the negated ranks of
    its pieces; their log probabilities then follow Zipf's law. Characters outside the vocabulary,
    and the space marker itself where a text contains it, become bytes, so decoding always returns
    the text.
    """

    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = [
            i
            for i in range(sp.get_piece_size())
            if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i) or sp.is_byte(i))
        ]
        scores = {i: sp.get_score(i) for i in plain}
        if sorted(s for s in scores.values() if s > -1e6)[:1] < [-1000.0]:  # ranks, not log probabilities
            scores = {i: -math.log(2 + min(-s, len(scores))) for i, s in scores.items()}
        self.pieces = {sp.id_to_piece(i): (scores[i], i) for i in plain}
        # By character: what may follow, and the score and ids of the piece that ends there.
        self.trie: dict[str, list] = {}
        for piece, (score, i) in self.pieces.items():
            node = self.trie
            for char in piece:
                found = node.setdefault(char, [{}, -math.inf, ()])
                node = found[0]
            found[1:] = score, (i,)
        self.longest = max(map(len, self.pieces))
        self.joints = {p[i : i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.byte_ids = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(sp.get_piece_size()) if sp.is_byte(i)}
        self.byte_score = min(scores.values()) - BYTE_PENALTY
        self.bytes_of = {i: p.replace(SPACE, " ").encode("utf-8") for p, (_, i) in self.pieces.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in self.byte_ids.items()}
        # Where no piece runs on from other characters into a space, or holds a line break, paths meet.
        apart = not any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.pieces)
        self.units = re.compile(f"{SPACE}*[^{SPACE}\n]+|\n|{SPACE}+" if apart else r"(?s).+")
        self.known = KnownUnits(self)

    def search(self, text: str) -> Iterator[int]:
        """Ids of the best segmentation of ``text`` (spaces already marked), committed as it goes.

        ``best`` and ``back`` hold the boundaries since the last committed one: the score of the best
        path to each, and where its last piece began.
        """
        window, longest, n = 8 * self.longest, self.longest, len(text)
        pieces, trie = self.pieces, self.trie
        base, at, stop = 0, 0, min(n, 2 * window)
        best, back = [-math.inf] * (stop + longest + 1), [(0, ())] * (stop + longest + 1)
        best[0] = 0.0
        while True:
            for at in range(at, stop):
                here, node, end, start = best[at], trie, at, base + at
                for char in text[start : start + longest]:
                    found = node.get(char)
                    if found is None:
                        break
                    node, score, ids = found
                    end += 1
                    if here + score > best[end]:
                        best[end], back[end] = here + score, (at, ids)
                if text[start] not in pieces:
                    raw = text[start].encode("utf-8")
                    if here + self.byte_score * len(raw) > best[at + 1]:
                        best[at + 1] = here + self.byte_score * len(raw)
                        back[at + 1] = (at, tuple(self.byte_ids[b] for b in raw))
            if base + stop >= n:
                break
            meet = self.meeting(back, best, stop)
            yield from self.path(back, meet)
            base, at = base + meet, stop - meet
            stop = min(n - base, at + (window if meet else at))  # no decision yet: the window grows
            more = stop + longest + 1 - (len(best) - meet)
            best = best[meet:] + [-math.inf] * more
            back = [(max(0, a - meet), ids) for a, ids in back[meet:]] + [(0, ())] * more
        yield from self.path(back, n - base)

    @staticmethod
    def path(back: list[tuple[int, tuple[int, ...]]], end: int) -> list[int]:
        found = []
        while end > 0:
            end, ids = back[end]
            found.append(ids)
        return [i for ids in reversed(found) for i in ids]

    @staticmethod
    def meeting(back: list[tuple[int, tuple[int, ...]]], best: list[float], first: int) -> int:
        """The last boundary that the paths to ``first`` and to all reached ones after it share; 0: only their start."""
        ends = {e for e in range(first, len(best)) if best[e] > -math.inf}
        while len(ends) > 1:
            top = max(ends)
            ends.remove(top)
            ends.add(back[top][0])
        return ends.pop()

    def encode(self, text: str) -> bytes:
        """Little-endian 32-bit ids of ``text``; none for an empty text."""
        if not text:
            return b""
        if SPACE in text:  # the marker as ordinary text: spelled in bytes
            marker = np.array([self.byte_ids[b] for b in SPACE.encode()], "<i4").tobytes()
            first, *others = (part.replace(" ", SPACE) for part in text.split(SPACE))
            return marker.join([self.joined(SPACE + first), *map(self.joined, others)])
        return self.joined(SPACE + text.replace(" ", SPACE))

    def joined(self, marked: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.units.findall(marked)))

    def decode(self, ids: bytes) -> str:
        data = b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<i4").tolist()))
        return data[1:].decode("utf-8")


class KnownUnits(dict):
    """Maps a unit of text to its ids. A last character that no piece joins to the one before stands alone."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, unit: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        encoder = self.encoder
        if 1 < len(unit) < encoder.longest and unit[-2:] not in encoder.joints:
            ids = self[unit[:-1]] + self[unit[-1]]
        else:
            ids = array("i", encoder.search(unit)).tobytes()
        self[unit] = ids
        return ids


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """``(doc_id, ids, n_tokens, same_text)``; ``same_text`` tells whether the ids decode to the text.

    A missing text counts as an empty one and has no ids.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = [encoder.encode(t) for t in texts]
            bounds = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
                    pa.array(np.diff(bounds).astype(np.int64)),
                    pa.array([encoder.decode(i) == t for i, t in zip(ids, texts, strict=True)]),
                ],
                ["doc_id", "ids", "n_tokens", "same_text"],
            )

    schema = "doc_id long, ids array<int>, n_tokens long, same_text boolean"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def default_model() -> bytes:
    """The model file in the folder that ``TOKENIZER_DIR`` names, read on the driver and sent along."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document and whether they decode to its exact text."""
    return encode_documents(spark.read.parquet(table_path(tables_dir, "documents")), default_model())
