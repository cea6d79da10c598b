"""How likely texts are under a hidden Markov model of the corpus.

Latent states are trained by Baum-Welch: every pass runs over all training texts, and only expected
counts leave the tasks. A text's score is the exact likelihood of its whole sequence.

Every word has its own probability in each state. The frequent ones fit into every task and are learned in all
passes. Any other word stands for its ending while the states are trained; the last expected counts of the
word itself are then summed up over the corpus and joined to the texts that hold it.
"""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.llm.text import CACHE_WORDS, small_batches, utf8, whole_groups
from soundframe.session import work_root
from soundframe.sources.paths import table_path

STATES = 6
PASSES = 3
HELD_WORDS = 1 << 17  # frequent words that every task holds, a bound on what is broadcast
ENDINGS = 1 << 12  # outcomes that stand for all other words while states are trained
ENDING_BYTES = 3
END, FIRST_WORD = 0, 1 + ENDINGS  # outcomes: the end of a text, endings, held words
SMOOTHING = 0.1
PRIOR = 10  # expected words in each state that follow the counts of the whole corpus
STRETCH = 64  # words handled at once
BATCH_BYTES = 1 << 20
BLOCK = 4096  # outcomes whose expected counts travel together
SHARE_BITS = 10  # of each state's share in a word, packed into one integer
SHIFTS, MOST = SHARE_BITS * np.arange(STATES), (1 << SHARE_BITS) - 1
RESCALED = 8  # words between two rescalings of a product; their probabilities stay far above underflow


def bounded(rows: pa.RecordBatch | pa.Table, column: str) -> Iterator[pa.RecordBatch | pa.Table]:
    """The same rows in parts of about ``BATCH_BYTES`` in ``column``, each beginning with a value there."""
    size = np.cumsum(pc.fill_null(pc.binary_length(rows.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = [0, *(np.flatnonzero(np.diff(size // BATCH_BYTES)) + 1), rows.num_rows]
    for start, end in itertools.pairwise(starts):
        if end > start:
            yield rows.slice(start, end - start)


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all of ``texts``, summed up in the tasks before it travels."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen: Counter[bytes] = Counter()
        for batch in small_batches(batches):
            for text in utf8(batch.column("text")):
                seen.update(text.lower().split())
            if len(seen) > CACHE_WORDS:
                yield out()
                seen.clear()
        yield out()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int) -> DataFrame:
    """The most frequent words of ``counts``, ``most`` at most; words of about the same count stay together."""
    level = F.floor(F.log2("n") * 8)
    found, lowest = 0, None
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        found += row["count"]
        if found > most:
            break
        lowest = row["level"]
    return counts.where(F.lit(False) if lowest is None else level >= lowest)


@dataclass
class Stretches:
    """Sequences cut into columns of ``STRETCH`` outcomes, longest column first."""

    seen: np.ndarray  # places x columns
    size: np.ndarray
    column: np.ndarray  # of each stretch, in the order of the texts
    counts: np.ndarray  # stretches of each text

    @classmethod
    def of(cls, seen: np.ndarray, lengths: np.ndarray) -> Stretches:
        """Of sequences laid end to end."""
        counts = -(-lengths // STRETCH)
        size = np.full(counts.sum(), STRETCH)
        size[np.cumsum(counts) - 1] = lengths - (counts - 1) * STRETCH
        padded = np.zeros((len(size), STRETCH), np.int64)
        padded[np.arange(STRETCH) < size[:, None]] = seen
        order = np.argsort(-size, kind="stable")
        return cls(np.ascontiguousarray(padded[order].T), size[order], np.argsort(order), counts)

    def active(self) -> list[int]:
        """Columns that reach each place."""
        return [int((self.size > t).sum()) for t in range(self.size.max(initial=0))]


@dataclass
class States:
    """Probabilities of the first state, of the next one, and of the outcomes in each state."""

    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # outcomes x states; a factor common to all states of an outcome changes no expected count

    def products(self, cut: Stretches, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each column, the product of its words' matrices (state before x state reached) and its log10 scale."""
        n = len(cut.size)
        product = np.repeat(np.eye(STATES, dtype=outcome.dtype)[:, :, None], n, axis=2)
        step, log = self.step.astype(outcome.dtype), np.zeros(n)
        for t, m in enumerate(cut.active()):
            moved = (step.T @ product[:, :, :m].reshape(STATES, -1)).reshape(STATES, STATES, m)
            moved *= outcome.take(cut.seen[t, :m], axis=1)[:, None, :]
            if t % RESCALED == RESCALED - 1:
                top = moved.max(axis=(0, 1))
                moved /= top
                log[:m] += np.log10(top)
            product[:, :, :m] = moved
        return product.transpose(2, 1, 0), log

    def ends(self, cut: Stretches, outcome: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The states before each column given the text so far, how well each state after it explains the rest, and each text's log10 likelihood."""
        product, scale = self.products(cut, outcome)
        order = np.argsort(-cut.counts, kind="stable")
        counts, start = cut.counts[order], (np.cumsum(cut.counts) - cut.counts)[order]
        columns = [cut.column[start[: (counts > k).sum()] + k] for k in range(counts.max(initial=0))]
        before, after = np.empty((len(scale), STATES)), np.empty((len(scale), STATES))
        # A step leads to the first state too: start from the states that would lead to it.
        now = np.tile(np.linalg.solve(self.step.T, self.first), (len(counts), 1))
        log = np.zeros(len(counts))
        for at in columns:
            before[at] = now[: len(at)]
            moved = np.einsum("ns,nst->nt", now[: len(at)], product[at])
            total = moved.sum(1)
            log[: len(at)] += scale[at] + np.log10(total)
            now[: len(at)] = moved / total[:, None]
        back = np.ones((len(counts), STATES))
        for at in reversed(columns):
            after[at] = back[: len(at)]
            moved = np.einsum("nst,nt->ns", product[at], back[: len(at)])
            back[: len(at)] = moved / moved.max(1, keepdims=True)
        return before.T, after.T, log[np.argsort(order)]

    def log10_likelihoods(self, seen: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Of whole sequences, laid end to end in ``seen``."""
        return self.ends(Stretches.of(seen, lengths), np.ascontiguousarray(self.emit.T))[2]

    def expected(self, seen: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states and of steps, and the share of each state in each outcome of ``seen``.

        This is the forward-backward recursion over whole sequences: inside all stretches side by
        side, between the states before and after each of them.
        """
        cut, outcome = Stretches.of(seen, lengths), np.ascontiguousarray(self.emit.T)
        step = self.step.astype(outcome.dtype)
        before, after = (x.astype(outcome.dtype) for x in self.ends(cut, outcome)[:2])
        active = cut.active()
        b = [outcome.take(cut.seen[t, :m], axis=1) for t, m in enumerate(active)]
        states = np.zeros((STRETCH, STATES, len(cut.size)), outcome.dtype)
        for t, m in enumerate(active):
            now = b[t] * (step.T @ (states[t - 1, :, :m] if t else before))
            scale = now.sum(0)
            np.divide(now, scale, out=states[t, :, :m])
            b[t] /= scale
        last = states[cut.size - 1, :, np.arange(len(cut.size))].T
        back, steps = after / (last * after).sum(0), np.zeros((STATES, STATES), outcome.dtype)
        begins = cut.column[np.cumsum(cut.counts) - cut.counts]
        before[:, begins] = 0  # no step leads to the first word of a text
        for t in range(len(active) - 1, -1, -1):
            m = active[t]
            ahead = b[t] * back[:, :m]
            steps += (states[t - 1, :, :m] if t else before) @ ahead.T
            states[t, :, :m] *= back[:, :m]
            back[:, :m] = step @ ahead
        shares = states.transpose(2, 0, 1)[cut.column]
        return states[0][:, begins].sum(1), steps * step, shares[np.arange(STRETCH) < cut.size[cut.column][:, None]]


    def relative(self) -> States:
        """The same states with each outcome's probabilities relative to its largest: expected counts in single precision."""
        return States(self.first, self.step, np.asfortranarray((self.emit / self.emit.max(1, keepdims=True)).astype(np.float32)))


class Outcomes(dict):
    """The outcome of each word: its own if it is held, else that of its ending."""

    def __init__(self, held: list[bytes]):
        super().__init__(zip(held, range(FIRST_WORD, FIRST_WORD + len(held)), strict=True))
        self[None] = END

    def __missing__(self, word: bytes) -> int:
        return 1 + zlib.crc32(word[-ENDING_BYTES:]) % ENDINGS

    def of(self, texts: list[bytes]) -> tuple[list[bytes | None], np.ndarray, np.ndarray]:
        """Words of all texts, each text followed by None as its end; their outcomes; the texts' lengths."""
        words: list[bytes | None] = []
        lengths = []
        for text in texts:
            found = text.lower().split()
            words += found
            words.append(None)
            lengths.append(len(found) + 1)
        sizes = np.array(lengths, np.int64)
        return words, np.fromiter(map(self.__getitem__, words), np.int64, len(words)), sizes


def packed(seen: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Sequences as binary values: bytes of equal weight side by side, as the high ones are mostly zero and compress well."""
    parts = np.split(seen.astype("<u4"), np.cumsum(lengths)[:-1])
    return pa.array([x.view(np.uint8).reshape(-1, 4).T.tobytes() for x in parts], pa.binary())


def unpacked(sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sequences laid end to end, and their lengths."""
    parts = [np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for x in sequences.to_pylist()]
    return np.concatenate(parts).astype(np.int64), np.array([len(x) for x in parts])


@dataclass
class Corpus:
    """What the training texts hold: the frequent words with their counts, and totals over all words."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int  # with one end for each text
    types: int  # distinct tokens, the end included
    texts: int

    def total(self) -> float:
        """Smoothed count of all outcomes: every token, and one that stands for the unseen."""
        return self.tokens + SMOOTHING * (self.types + 1)


def train(sequences: DataFrame, corpus: Corpus) -> tuple[States, States, np.ndarray]:
    """Baum-Welch over all of ``sequences``: the last two models, and the weights in each state that the last adds up to."""
    context = sequences.sparkSession.sparkContext
    total = corpus.total()
    counts = np.r_[corpus.texts, np.ones(ENDINGS), corpus.counts] + SMOOTHING
    emit = counts[:, None] * np.random.default_rng(5).uniform(0.5, 1.5, (len(counts), STATES)) / total
    model = States(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.4 / STATES) + 0.6 * np.eye(STATES), np.asfortranarray(emit))
    for _ in range(PASSES):
        last, shared = model, context.broadcast(model.relative())

        def expect(batches: Iterator[pa.RecordBatch], shared: Broadcast = shared) -> Iterator[pa.RecordBatch]:
            model = shared.value
            sums = np.zeros((1 + STATES + len(model.emit), STATES))
            for part in itertools.chain.from_iterable(bounded(b, "sequence") for b in batches):
                seen, lengths = unpacked(part.column("sequence"))
                first, steps, shares = model.expected(seen, lengths)
                sums[0] += first
                sums[1 : 1 + STATES] += steps
                for s in range(STATES):
                    sums[1 + STATES :, s] += np.bincount(seen, shares[:, s], len(model.emit))
            blocks = np.split(sums.astype(np.float32), range(BLOCK, len(sums), BLOCK))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(blocks)), pa.int32()), pa.array([x.tobytes() for x in blocks])], ["block", "sums"])

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks: dict[int, np.ndarray] = {}
            for batch in batches:
                for block, sums in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    blocks[block] = blocks.get(block, 0) + np.frombuffer(sums, np.float32).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(list(blocks), pa.int32()), pa.array([x.tobytes() for x in blocks.values()], pa.binary())], ["block", "sums"])

        schema = "block int, sums binary"
        found = sequences.select("sequence").mapInArrow(expect, schema).repartition("block").mapInArrow(add, schema)
        sums = np.zeros((1 + STATES + len(counts), STATES))
        for row in found.collect():
            part = np.frombuffer(row["sums"]).reshape(-1, STATES)
            sums[row["block"] * BLOCK :][: len(part)] = part
        first, step, words = sums[0] + SMOOTHING, sums[1 : 1 + STATES] + SMOOTHING, sums[1 + STATES :]
        # The expected counts of a word in all states add up to its count.
        totals = words.sum(0) + (corpus.types + 1) * SMOOTHING / STATES + PRIOR
        emit = weights(words, words.sum(1, keepdims=True), total) / totals
        # A little identity keeps the step matrix invertible.
        step = 0.999 * step / step.sum(1, keepdims=True) + 0.001 * np.eye(STATES)
        # Stored state by state, as the recursions read it.
        model = States(first / first.sum(), step, np.asfortranarray(emit))
    return last, model, totals


def weights(expected: np.ndarray, n: np.ndarray, total: float) -> np.ndarray:
    """Weights of words in each state, from their expected counts there and their counts."""
    return expected + SMOOTHING / STATES + PRIOR * (n + SMOOTHING) / total


def other_words(rows: DataFrame, model: States) -> DataFrame:
    """The words of ``rows`` that tasks don't hold, each with its count and its shares of the states over all training texts."""
    shared = rows.sparkSession.sparkContext.broadcast(model.relative())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in itertools.chain.from_iterable(bounded(b, "sequence") for b in batches):
            seen, lengths = unpacked(part.column("sequence"))
            at = np.flatnonzero((seen != END) & (seen < FIRST_WORD))
            text = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(seen)) - (np.cumsum(lengths) - lengths)[text]
            shares = np.rint(shared.value.expected(seen, lengths)[2][at] * MOST).astype(np.int64) @ (1 << SHIFTS)
            row, training = (part.column(c).to_numpy(zero_copy_only=False)[text[at]] for c in ("row", "training"))
            words = np.frombuffer(b"".join(part.column("others").to_pylist()), np.int64)
            found = [row, place[at].astype(np.int32), words, np.where(training, shares, -1)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, found)], ["row", "place", "word", "shares"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for same in whole_groups(batches, "word"):
            row, place, word, shares = (c.to_numpy() for c in same.columns)
            begins = np.r_[True, word[1:] != word[:-1]]
            starts, group, training = np.flatnonzero(begins), np.cumsum(begins) - 1, shares >= 0
            n = np.add.reduceat(training.astype(np.int64), starts)
            sums = np.add.reduceat((shares[:, None] >> SHIFTS & MOST) * training[:, None], starts)
            shares = np.rint(sums * (MOST / np.maximum(sums.sum(1, keepdims=True), 1))).astype(np.int64) @ (1 << SHIFTS)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (row, place, n[group], shares[group]))], ["row", "place", "n", "shares"])

    # No word here is among the most frequent of the corpus, so none makes up much of a partition.
    found = rows.mapInArrow(find, "row long, place int, word long, shares long").repartition("word").sortWithinPartitions("word")
    return found.mapInArrow(learn, "row long, place int, n long, shares long")


def score_texts(docs: DataFrame, training: Column, held_words: int = HELD_WORDS) -> DataFrame:
    """Score every row of ``docs`` with a model of those where ``training`` holds.

    Adds ``n_tokens``, ``n_known`` (tokens found in training), ``train_tokens``, ``base_score`` (each
    token by its count alone) and ``score`` to ``doc_id``. A missing text is an empty one: its end
    alone. Without training texts all tokens are unknown, and equally likely. Repeated rows each get
    their own result.

    ``held_words`` bounds what every task holds in memory. All other words are learned too, but stand for
    their endings until the last pass, and are told apart by 64-bit hashes.
    """
    work_root(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    texts = docs.where(training).select("text")
    counts = word_counts(texts).checkpoint()
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    n_texts = texts.count()
    top = frequent(counts, held_words).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words = [bytes(w) for w in top["word"]]
    corpus = Corpus(words, top["n"].to_numpy(float), size[0] + n_texts, size[1] + bool(n_texts), n_texts)
    outcomes = context.broadcast(Outcomes(words))
    marked = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in itertools.chain.from_iterable(bounded(b, "text") for b in batches):
            words, seen, lengths = outcomes.value.of(utf8(part.column("text")))
            other = np.flatnonzero((seen != END) & (seen < FIRST_WORD))
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(words[i]) for i in other), np.uint64, len(other))
            others = [x.tobytes() for x in np.split(hashes, np.searchsorted(other, np.cumsum(lengths)[:-1]))]
            found = [part.column("doc_id"), part.column("training"), packed(seen, lengths), pa.array(others, pa.binary())]
            yield pa.RecordBatch.from_arrays(found, ["doc_id", "training", "sequence", "others"])

    rows = marked.mapInArrow(encode, "doc_id long, training boolean, sequence binary, others binary")
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    last, model, totals = train(rows.where("training"), corpus)
    trained = context.broadcast(model)
    logs = np.log10(np.r_[n_texts, np.zeros(ENDINGS), corpus.counts] + SMOOTHING)
    total, base_total = corpus.total(), float(np.log10(corpus.tokens + SMOOTHING * (corpus.types + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = trained.value
        for part in itertools.chain.from_iterable(bounded(t, "sequence") for t in whole_groups(batches, "row")):
            place, n, codes = (part.column(c).to_numpy() for c in ("place", "n", "shares"))
            texts, n, codes = part.filter(pa.array(place < 0)), n[place >= 0], codes[place >= 0]
            seen, lengths = unpacked(texts.column("sequence"))
            starts = np.cumsum(lengths) - lengths
            shares = (codes[:, None] >> SHIFTS & MOST).astype(float)
            shares /= np.maximum(shares.sum(1, keepdims=True), 1)
            own = weights(n[:, None] * shares, n[:, None], total) / totals
            other = (seen != END) & (seen < FIRST_WORD)
            base, known = logs[seen], (seen != END) | (n_texts > 0)
            base[other], known[other] = np.log10(n + SMOOTHING), n > 0
            used, seen = np.unique(np.where(other, END, seen), return_inverse=True)
            seen[other] = len(used) + np.arange(len(n))
            states = States(model.first, model.step, np.concatenate([model.emit[used], own]))
            found = [
                lengths,
                np.add.reduceat(known.astype(np.int64), starts),
                np.add.reduceat(base, starts) - lengths * base_total,
                states.log10_likelihoods(seen, lengths),
            ]
            yield pa.RecordBatch.from_arrays([texts.column("doc_id").combine_chunks(), *map(pa.array, found)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    # Each text comes before the words that were looked up for it.
    whole = rows.select("row", F.lit(-1).alias("place"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("shares"), "doc_id", "sequence")
    joined = whole.unionByName(other_words(rows, last), allowMissingColumns=True).repartition("row").sortWithinPartitions("row", "place")
    scored = joined.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(corpus.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the tenth of documents that is never learned from; a missing id is not held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log likelihood of every document, learned from nine tenths of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scores = score_texts(docs, ~held_out())
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
