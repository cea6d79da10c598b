"""Spelling variants against a comparison of all words, on texts made up for the tests."""

import random
import re
import zlib
from collections import Counter

from soundframe.llm import spellings


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_groups(counts):
    near = {w: [v for v in counts if one_letter_apart(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    out = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, n, forms[word], root, len(near[word]), counts.get(forms[word])))
    return out


def test_groups_equal_a_comparison_of_all_words(spark):
    random.seed(4)
    words = {"".join(random.choices("abé", k=random.randint(1, 8))) for _ in range(300)}
    words |= {"x" * n for n in (5, 6, 7, 30, 31, 32, 33, 34, 900, 901)} | {"x" * 33 + "y", "y" + "x" * 31, "x" * 450 + "y" + "x" * 449}
    counts = {w: random.choice([3, 3, 4, 6, 7, 12, 13, 30]) for w in sorted(words)}
    table = spark.createDataFrame([(0, w, n) for w, n in counts.items()], "form int, word string, n long").repartition(3)
    assert {tuple(r) for r in spellings.spelling_groups(table).collect()} == expected_groups(counts)


def test_no_words(spark):
    assert not spellings.spelling_groups(spark.createDataFrame([], "word string, n long")).collect()


def test_words_of_documents(spark, tmp_path):
    random.seed(5)
    vocabulary = ["Ébène", "maison", "maisons", "raison", "saison", "ÀB", "straße", "strasse", "Maisón"]
    texts = [None, "", "1 2 3", *(" ".join(random.choices(vocabulary, k=60)) + "\nmaison-RAISON,saison1" for _ in range(40))]
    # An extra column with the name of a result.
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c < "\x80" else c for c in run)
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert {tuple(r) for r in spellings.spelling_variants(spark, str(tmp_path)).collect()} == expected_groups(counts)
