"""Personal data in texts: fixed formats first, then identifiers found through their context.

Mail addresses, IP addresses, card and phone numbers are matched by format. They are the seeds of a
bootstrap: the two words before and the two after such a span are lexical patterns. A pattern
scores by the share of known identifiers among all identifier-like values it surrounds, a value by
the patterns around it, and both are updated in turn. Values that end with a high score through well
supported patterns are reported as spans of kind ``id``.

Everything runs as column expressions. Only texts with a digit or an @ are searched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundframe.session import work_root
from soundframe.sources.paths import table_path

# In this order where spans start at the same place. Repetitions are possessive or of one character, and
# no match starts inside a run that was already tried: long texts then take linear time and no stack.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
FOUND = "id"
TOKEN = r"(?<![A-Za-z0-9_@%+/.-])(?=[A-Za-z_@%+/.-]*+[0-9])[A-Za-z0-9_@%+/.-]*[A-Za-z0-9_@%+/-]"
MIN_TOKEN_CHARS, MIN_TOKEN_DIGITS = 7, 4  # of values that no format makes known
ROUNDS = 3
PATTERN_WORDS = 2  # a single word may be one like "the", which stands beside anything
MIN_SEEDS = 3  # distinct known identifiers behind a pattern
MIN_SCORE = 0.7

SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
BASE_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string,before:string,after:string>>"
SIDE_CHARS = 40


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def valid(kind: str, value: Column) -> Column:
    n = F.length(digits(value))
    if kind == "ip":
        parts = F.transform(F.split(value, "[.]"), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return n.between(12, 19) & F.call_function("luhn_check", digits(value))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right with their code point offsets and the text on either side."""
    none = F.array().cast(SPAN)

    def add(both: Column, state: Column, i: Column) -> Column:
        value, before, after = F.get(both["found"], i), F.get(both["between"], i), F.get(both["between"], i + 1)
        left = F.concat(state["left"], F.right(before, F.lit(SIDE_CHARS)))
        right = F.concat_ws("", after, F.get(both["found"], i + 1), F.get(both["between"], i + 2))
        start = state["at"] + F.length(before)
        end = start + F.length(value)
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            value.alias("value"),
            F.right(left, F.lit(SIDE_CHARS)).alias("before"),
            F.left(right, F.lit(SIDE_CHARS)).alias("after"),
        )
        left = F.right(F.concat(left, value), F.lit(SIDE_CHARS))
        return F.struct(end.alias("at"), left.alias("left"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def spans(both: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("left"), none.alias("spans"))
        steps = F.sequence(F.lit(0), F.size(both["found"]) - 1)
        return F.aggregate(steps, start, lambda state, i: add(both, state, i), lambda state: state["spans"])

    # An array of one element binds both lists to a name, so that each is computed once.
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    both = F.array(F.struct(found, F.split(text, pattern, -1).alias("between")))
    return F.when(F.regexp_like(text, F.lit(pattern)), F.transform(both, spans)[0]).otherwise(none)


def of_kind(text: Column, kind: str, order: int) -> Column:
    kept = F.filter(matches(text, FORMATS[kind]), lambda s: valid(kind, s["value"]))
    added = {"rank": F.lit(order), "kind": F.lit(kind)}
    names = ["start", "rank", "end", "kind", "value", "before", "after"]
    return F.transform(kept, lambda s: F.struct(*(added.get(n, s[n]).alias(n) for n in names)))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start and kind, joined by commas."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def words_next_to(side: Column, pick: Callable[[Column], Column]) -> Column:
    """The words that ``pick`` takes from ``side``, in lower case and without punctuation."""
    return F.lower(F.regexp_replace(pick(F.trim(F.regexp_replace(side, r"\s+", " "))), r"[^\p{L} ]", ""))


def contextual_values(tokens: DataFrame) -> DataFrame:
    """The values of ``tokens`` (``value``, ``known``, ``patterns``) that their contexts show to be identifiers."""
    edges = tokens.select(F.md5("value").alias("value"), "known", F.explode("patterns").alias("pattern"))
    edges = edges.groupBy("value", "pattern").agg(F.max("known").alias("known")).checkpoint()
    scores = edges.groupBy("value").agg(F.max("known").cast("double").alias("score"))
    for _ in range(ROUNDS):
        patterns = (
            edges.join(scores, "value")
            .groupBy("pattern")
            .agg((F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count_if("known").alias("seeds"))
            .where(F.col("seeds") >= MIN_SEEDS)
        )
        scores = (
            edges.join(patterns, "pattern")
            .groupBy("value")
            .agg(F.greatest(F.max("known").cast("double"), F.avg("trust")).alias("score"))
            .checkpoint()
        )
    return scores.where(F.col("score") >= MIN_SCORE).select("value")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: counts by format, the spans of the fixed formats and all spans.

    ``base`` and ``spans`` list ``kind:start:end`` in code points, the end exclusive. A missing text
    is an empty one and has no spans. Repeated rows each get their own result.
    """
    work_root(docs.sparkSession)
    text = F.col("text")
    base = F.concat(*(of_kind(text, kind, order) for order, kind in enumerate(FORMATS)))
    searched = F.coalesce(F.regexp_like(text, F.lit("[0-9@]")), F.lit(False))
    tokens = F.filter(
        matches(text, TOKEN),
        lambda t: (F.length(t["value"]) >= MIN_TOKEN_CHARS) & (F.length(digits(t["value"])) >= MIN_TOKEN_DIGITS),
    )
    rows = (
        docs.select(
            "doc_id",
            F.when(searched, base).otherwise(F.array().cast(BASE_SPAN)).alias("base"),
            F.when(searched, tokens).otherwise(F.array().cast(SPAN)).alias("tokens"),
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    overlaps = F.exists("base", lambda b: (b["start"] < F.col("t.end")) & (F.col("t.start") < b["end"]))
    inside = F.exists(
        "base",
        lambda b: (b["start"] <= F.col("t.start"))
        & (F.col("t.end") <= b["end"])
        & (F.col("t.end") - F.col("t.start") < b["end"] - b["start"]),
    )
    before = words_next_to(F.col("t.before"), lambda x: F.substring_index(x, " ", -PATTERN_WORDS))
    after = words_next_to(F.col("t.after"), lambda x: F.substring_index(x, " ", PATTERN_WORDS))
    patterns = F.array(F.concat(F.lit("after "), before), F.concat(F.lit("before "), after)).alias("patterns")
    known = rows.select("base", F.explode("base").alias("t")).where(~inside).select("t.value", F.lit(True).alias("known"), patterns)
    unknown = (
        rows.select("row", "base", F.explode("tokens").alias("t"))
        .where(~overlaps)
        .select("row", "t.start", "t.end", "t.value", F.lit(False).alias("known"), patterns)
    )
    accepted = contextual_values(known.union(unknown.select(known.columns)))
    more = (
        unknown.join(accepted.withColumnRenamed("value", "accepted"), F.md5("value") == F.col("accepted"), "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(len(FORMATS)).alias("rank"), "end", F.lit(FOUND).alias("kind"))).alias("more"))
    )
    spans = F.transform("base", lambda s: F.struct(*(s[n].alias(n) for n in ("start", "rank", "end", "kind"))))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in FORMATS]
    return rows.join(more, "row", "left").select(
        "doc_id", *counts, listed(F.col("base")).alias("base"), listed(F.concat(spans, F.coalesce("more", F.array()))).alias("spans")
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the spans of fixed formats, and all spans of every document."""
    found = personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")
