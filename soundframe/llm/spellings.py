"""Words that differ by one letter, and the most frequent spelling that each of them may stand for.

The frequent words form a trie: a table with one row for each prefix (node), which holds the letters
that follow it and, for each of them, the letters after that. The search is a frontier of states
``(letters, at, node)``: the first ``at`` letters of a word led to ``node``, with exactly one letter
replaced or added on the way. Each step joins the states of one depth with the nodes of that depth.
States whose next letter does not follow their node are dropped before they travel; those that use up
their word at the end of another are its neighbours.

Most branches lie near the root. So words are entered twice, forwards and backwards, and edits are
only made in the far half of each entry: any edit lies in the far half of one of the two. Removing a
letter needs no states of its own, as the shorter word finds the longer one by adding it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.session import fresh_path, work_root
from soundframe.sources.paths import table_path

RUNS = "([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TRIE_LETTERS = 32  # longer words are compared by long_pairs, which keeps the number of steps bounded
ENTRY = {">": F.col, "<": F.reverse}  # the first letter of an entry tells its direction
END = "."  # follows the last letter of a word in the trie


def spelled_words(docs: DataFrame, every: int | None = None) -> DataFrame:
    """``word`` for each run of letters in ``text``, with A-Z in lower case.

    With ``every``, one of so many runs loses a letter, chosen by a checksum of ``doc_id`` and the run:
    made-up typing errors, by which a search for variants can be judged.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUNS))).alias("word"))
    if not every:
        return runs.select("word")
    sum_of_run = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word").cast("binary"))
    at = F.col("sum") % F.length("word")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
    return runs.withColumn("sum", sum_of_run).select(F.when(F.col("sum") % every == 0, shorter).otherwise(F.col("word")).alias("word"))


def letter(text: str, at: Column) -> Column:
    """The letter after the first ``at`` ones, or the end."""
    return F.when(at < F.length(text), F.substring(text, at + 1, F.lit(1))).otherwise(END)


def trie_nodes(entries: DataFrame) -> DataFrame:
    """``(depth, node, next)``: for each prefix that an edit can meet, its letters and the letters after them."""
    depths = entries.select("letters", F.explode(F.sequence(F.greatest(F.col("start") - 1, F.lit(1)), F.length("letters") - 1)).alias("depth"))
    steps = depths.select(
        "depth",
        F.substring("letters", F.lit(1), F.col("depth")).alias("node"),
        letter("letters", F.col("depth")).alias("letter"),
        letter("letters", F.col("depth") + 1).alias("then"),
    )
    after = steps.groupBy("depth", "node", "letter").agg(F.array_join(F.collect_set("then"), "").alias("then"))
    return after.groupBy("depth", "node").agg(F.collect_list(F.struct("letter", "then")).alias("next"))


def next_states(states: DataFrame, nodes: DataFrame) -> DataFrame:
    """``(letters, at, node)`` one letter further down; ``at`` is null if nothing was edited so far."""
    own = F.coalesce("at", F.length("node"))
    here = states.join(nodes, "node").select("letters", "at", "node", own.alias("own"), letter("letters", own).alias("wanted"), F.explode("next").alias("next"))
    fits = lambda at: F.instr("next.then", letter("letters", at)) > 0
    found, other = F.col("next.letter"), F.col("next.letter") != F.col("wanted")
    followed = F.when(F.col("at").isNotNull() & ~other & fits(F.col("own") + 1), F.col("own") + 1)
    # A letter equal to the wanted one is added after it instead; of two letters, the smaller is replaced.
    added = F.when(F.col("at").isNull() & other & fits(F.col("own")), F.col("own"))
    replaced = F.when(
        F.col("at").isNull() & (F.col("own") < F.length("letters")) & (found > F.col("wanted")) & fits(F.col("own") + 1), F.col("own") + 1
    )
    moved = here.select("letters", F.concat("node", found).alias("node"), F.coalesce(followed, added).alias("one"), replaced.alias("two"))
    return (
        moved.where("one is not null or two is not null")
        .select("letters", "node", F.explode(F.array("one", "two")).alias("at"))
        .where("at is not null")
    )


def trie_pairs(words: DataFrame) -> DataFrame:
    """``(a, b)`` for words one letter apart, by a search through the trie, one depth at a time."""
    spark = words.sparkSession
    entries = reduce(
        DataFrame.unionAll,
        (
            words.select(F.concat(F.lit(mark), way("word")).alias("letters"), (1 + (F.length("word") + i) / 2).cast("int").alias("start"))
            for i, (mark, way) in enumerate(ENTRY.items())
        ),
    )
    trie, kept, steps = (fresh_path(spark, name) for name in ("trie", "trie-entries", "trie-states"))
    entries.write.parquet(kept)
    entries = spark.read.parquet(kept)
    trie_nodes(entries).repartitionByRange("depth", "node").write.partitionBy("depth").parquet(trie)
    nodes = spark.read.schema("node string, next array<struct<letter string, then string>>, depth int").parquet(trie)
    first, last = entries.agg(F.min("start"), F.max(F.length("letters"))).first()
    schema = "letters string, node string, at int, depth int"
    done = F.col("at") == F.length("letters")
    for depth in range(first or 0, last or 0):
        unedited = entries.where((F.col("start") <= depth) & (F.length("letters") >= depth))
        states = unedited.select("letters", F.substring("letters", 1, depth).alias("node"), F.lit(None).cast("int").alias("at"))
        if depth > first:
            edited = spark.read.schema(schema).parquet(f"{steps}/depth={depth}").where(~done)
            states = states.unionByName(edited.select("letters", "node", "at"))
        next_states(states, nodes.where(F.col("depth") == depth).drop("depth")).write.parquet(f"{steps}/depth={depth + 1}")
    if not last:
        return spark.createDataFrame([], "a string, b string")
    texts = (F.when(F.col(c).startswith("<"), F.reverse(F.expr(f"substring({c}, 2)"))).otherwise(F.expr(f"substring({c}, 2)")) for c in ("letters", "node"))
    return spark.read.schema(schema).parquet(steps).where(done).select(*(t.alias(c) for t, c in zip(texts, "ab", strict=True)))


def long_pairs(words: DataFrame) -> DataFrame:
    """``(a, b)`` for long words one letter apart: those that are equal once a letter is taken out of one or both.

    At most one word for each letter of the alphabet shares such a text and the place of the letter.
    """
    text = lambda i: F.concat(F.substring("word", F.lit(1), i - 1), F.substring("word", i + 1, F.length("word")))
    without = words.select("word", F.posexplode(F.transform(F.sequence(F.lit(1), F.length("word")), lambda i: F.xxhash64(text(i)))).alias("at", "rest"))
    one, two = without.withColumnRenamed("word", "a"), without.withColumnRenamed("word", "b")
    replaced = one.join(two, ["at", "rest"]).where("a < b").select("a", "b")
    added = words.select(F.col("word").alias("a"), F.xxhash64("word").alias("rest")).join(two, "rest").select("a", "b")
    return replaced.unionAll(added).where(F.levenshtein("a", "b", 1) == 1)


def spelling_groups(counts: DataFrame, ratio: int = 2) -> DataFrame:
    """``(word, n, form, root, n_near, form_n)`` for each row of ``counts`` (distinct ``word``, ``n``).

    Words are near if exactly one letter is added, removed or replaced. ``form`` is the most frequent near
    word (of equal ones the first in code point order) if it is at least ``ratio`` times as frequent as the
    word, else null. ``root`` is reached by following forms to the last; it is the word itself without one.
    """
    spark = counts.sparkSession
    work_root(spark)
    counts = counts.select("word", "n").checkpoint()
    short = F.length("word") <= TRIE_LETTERS
    pairs = trie_pairs(counts.where(short).select("word"))
    # Words around the limit take part in both searches.
    rest = counts.where(F.length("word") >= TRIE_LETTERS).select("word")
    pairs = pairs.unionAll(long_pairs(rest)).distinct()
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
    near = both.join(counts.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")
    # The least of (-n, word) is the most frequent word, and the first of equal ones.
    best = near.groupBy("a").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("word"))).alias("best"))
    stands = -F.col("best.n") >= ratio * F.col("n")
    found = counts.join(best, F.col("word") == F.col("a"), "left").select(
        "word",
        "n",
        F.when(stands, F.col("best.word")).alias("form"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(stands, -F.col("best.n")).alias("form_n"),
    )
    found = found.checkpoint()
    # Forms grow at least twice as frequent with each step, so paths are short; each pass doubles their reach.
    roots = found.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select("word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants among all words of at least 5 letters that the documents hold at least 3 times."""
    words = spelled_words(spark.read.parquet(table_path(tables_dir, "documents")), every=97)
    return spelling_groups(words.where(F.length("word") >= 5).groupBy("word").agg(F.count("*").alias("n")).where("n >= 3"))
