"""Corpus operators against brute force, on texts made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from soundframe.llm import contamination, language_model, license_templates, licenses, lines, near_copies, near_vectors
from soundframe.llm import personal_data, pieces, quality, token_files
from soundframe.llm.components import components

ODD_TEXTS = [None, "", " \n ", "One line only here", "one LINE only here \nx", "🙂 ünï\n\none line only here", "w " * 20_000]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def linked(pairs, ids):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_components(spark):
    random.seed(1)
    links = [(i, i + 1) for i in range(200, 240)] + [(random.randrange(150), random.randrange(150)) for _ in range(90)]
    expected = linked(links, {x for pair in links for x in pair if pair[0] != pair[1]})
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_near_copies(spark, length, percent):
    random.seed(length)
    words = [f"w{i}" for i in range(500)]
    texts = list(ODD_TEXTS)
    for size in (1, 4, 9, 12, 40, 120):
        base = random.choices(words, k=size)
        for changes in (0, 0, 0, 1, 1, 2, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(changes):
                copy[random.randrange(size)] = random.choice(words)
            texts.append(" ".join(copy))

    long = random.choices(words, k=3000)
    texts += [" ".join(long), " ".join(long[:2700]), " ".join(long[150:]), " ".join(random.choices(words, k=3000))]

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + length]) for i in range(max(1, len(w) - length + 1))} if w else set()

    sets = list(map(shingles, texts))
    pairs = [
        (a, b)
        for a in range(len(sets))
        for b in range(a)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    groups = linked(pairs, range(len(sets)))
    found = near_copies.near_copy_groups(documents(spark, texts), length, percent).collect()
    assert {tuple(r) for r in found} == {(i, len(s), groups[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("size", [600, 1500, 5000])
def test_long_signatures_keep_linked_sets(size):
    for hashes in np.random.default_rng(size).integers(0, 1 << 64, (40, size + size // 20), np.uint64):
        a, b = hashes[:size], hashes[size // 20 :]  # more than 90% of all are common
        signatures = near_copies.long_signature(a), near_copies.long_signature(b)
        assert near_copies.long_signatures_allow(len(a), len(b), *signatures, 90)


@pytest.mark.parametrize("size", [1, 10, 300, 1_000_000])
def test_tiles_grow_in_proportion_to_the_set(size):
    shingles = np.arange(size, dtype=np.uint64)
    keys = near_copies.tile_keys(shingles, 80, shingles[: size // 2])
    assert len(keys) == size // 5 + size // 9 + 2


def test_repeated_lines(spark):
    texts = [*ODD_TEXTS, "same line twice\nsame line twice\nkept", "Same line twice\nshort\nshort", "short"]
    key = lambda line: line.strip(" \t\n\x0b\f\r").lower()
    first = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    for row in lines.remove_repeated_lines(documents(spark, texts)).collect():
        before = (texts[row.doc_id] or "").split("\n")
        kept = [x for x in before if len(key(x)) < 10 or first[key(x)] == row.doc_id]
        assert (row.text or "", row.n_lines, row.n_dropped) == ("\n".join(kept), len(before), len(before) - len(kept))


def test_personal_data_formats(spark):
    texts = [
        *ODD_TEXTS,
        "🙂 a@b.co a@b.c%d@e.f 1.2.3.4.5.6.7.8 256.1.1.1 +1 (269) 555-3296 4524132264652876",
        "9" * 20_000,
        "a." * 9_000 + "@" + "b." * 9_000 + "c",
    ]
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(d) for d in value if d.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    for row in personal_data.personal_data(documents(spark, texts)).collect():
        spans = sorted(
            (m.start(), rank, m.end(), kind)
            for rank, (kind, pattern) in enumerate(patterns.items())
            for m in re.finditer(pattern, texts[row.doc_id] or "")
            if valid(kind, m[0])
        )
        assert row.base == ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def test_context_reveals_identifiers(spark):
    known = [f"reach account user{1000 + i}@mail.example today" for i in range(9)]
    row = personal_data.personal_data(documents(spark, [*known, "reach account ZX-9900-1122 today", "in 20190102 xyz"])).collect()
    spans = {r.doc_id: r.spans for r in row}
    assert spans[9] == "id:14:26" and spans[10] == ""


@pytest.mark.parametrize("seed", ["for.{}@mail.example.com", "jo{}hn@mail.example", "+1 (017) 555-77{}"])
def test_context_of_every_format_reveals_identifiers(spark, seed):
    # Made-up identifiers. Names without digits stand for short seeds, spaced numbers for long ones.
    seeds = [seed.format("".join("abcdefghij"[int(c)] for c in str(i)) if "jo" in seed else i) for i in range(10, 19)]
    texts = [*(f"Reach account {s} today." for s in seeds), "Reach account ZX-9900-1122. Thanks", "Reach account ZX-9900-1123...", "in 20190102."]
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert [spans[i] for i in (9, 10, 11)] == ["id:14:26", "id:14:26", ""]


def test_single_common_words_reveal_nothing(spark):
    # Made-up addresses, each between other words but for the one next to it.
    words = ["river", "stone", "cloud", "paper", "glass", "north", "south", "small", "green"]
    texts = [f"{w} the user{1000 + i}@mail.example of {w}" for i, w in enumerate(words)] + ["window the 4000123412341235 of doors"]
    spans = {r.doc_id: r.spans for r in personal_data.personal_data(documents(spark, texts)).collect()}
    assert spans[9] == "" and spans[0].startswith("email:")


def test_token_files(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD_TEXTS, "It's the <|endoftext|> ÀÉ É don't!! 42nd\x85x ''s"]
    token_files.write_token_files(documents(spark, texts), str(tmp_path / "ids"), path)
    rows = token_files.ids_checksums(token_files.read_token_files(spark, str(tmp_path / "ids"))).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(row) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_marks_outside_ascii_join_the_punctuation_after_them():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        words = token_files.WordTokens(f.read())
    for word in ["end", "été", "É", "I\u0307", "İ", "\ufb1d", "e\u0301", ""]:
        for mark in ["", "”", "’", "»", "—", "…", "🙂", "👩‍🚀", "²", "\xa0", "\u0301"]:
            for after in ["", ".", ",", '"', "...", ").", "-", "'s"]:
                text = f"so {word}{mark}{after} on"
                expected = tokenizer.encode(text, add_special_tokens=False).ids
                assert np.frombuffer(words.encode(text.encode()), "<u4").tolist() == expected, text


def test_piece_search_is_optimal_and_reversible():
    encoder = pieces.PieceEncoder(pieces.default_model())
    random.seed(2)
    for size in (1, 5, 60, 900):
        text = "".join(random.choices("aentrshi▁", k=size))
        best = [0.0]
        for end in range(1, size + 1):
            starts = range(max(0, end - encoder.longest), end)
            best.append(max(best[s] + encoder.pieces[text[s:end]][0] for s in starts if text[s:end] in encoder.pieces))
        worth = {i: score for score, i in encoder.pieces.values()}
        assert sum(worth[i] for i in encoder.search(text)) == pytest.approx(best[-1])
    for text in [*ODD_TEXTS[1:], "▁ ▁▁x  y", "a" * 30_000, "日本語🙂\0\r\n"]:
        assert encoder.decode(encoder.encode(text)) == text


def test_near_vectors(spark):
    random = np.random.default_rng(4)
    base = random.standard_normal((60, 32))
    rows = np.concatenate([base, base[:30] + 0.15 * random.standard_normal((30, 32)), base[:5]]).tolist()
    rows += [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    found = near_vectors.near_vector_groups(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>"))
    unit = np.array(rows[:95]) / np.linalg.norm(rows[:95], axis=1, keepdims=True)
    pairs = [(a, b) for a, b in np.argwhere(unit @ unit.T >= 0.95).tolist() if a != b]
    result = {r.vec_id: r for r in found.collect()}
    assert 0.9 * len(pairs) <= sum(r.n_links for r in result.values()) <= len(pairs)
    assert all(result[i].component_id == i and result[i].kept and not result[i].n_links for i in range(95, 100))


def test_language_model(spark):
    texts = [*ODD_TEXTS, *(" ".join(random.Random(i).choices(["a", "b", "c", f"x{i}"], k=70)) for i in range(30))]
    docs = documents(spark, texts)
    found = language_model.score_texts(docs, language_model.F.col("doc_id") % 5 != 0, held_words=4).collect()
    words = [[*(t or "").lower().split(), None] for t in texts]
    counts = {}
    for i, ws in enumerate(words):
        for w in ws if i % 5 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for row in found:
        ws = words[row.doc_id]
        expected = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert row.base_score == pytest.approx(expected) and np.isfinite(row.score)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(w in counts for w in ws), total)


def test_rare_words_have_states_of_their_own(spark):
    # Made-up texts of two topics; every word is rarer than "the".
    texts = [" ".join(["the", *random.Random(i).choices([f"{'ab'[i % 2]}{k}" for k in range(8)], k=40)]) for i in range(60)]
    texts += ["the " * 900, "a1 a2 a3 a4 " * 5, "a1 b2 a3 b4 " * 5, "new words"]
    docs, learned = documents(spark, texts), language_model.F.col("doc_id") <= 60
    few, all_held = ({r.doc_id: r.score for r in language_model.score_texts(docs, learned, n).collect()} for n in (1, 1000))
    assert few[61] > few[62] + 1 and all_held[61] > all_held[62] + 1


def test_expected_counts_equal_a_plain_forward_backward():
    random = np.random.default_rng(4)
    k = language_model.STATES
    model = language_model.States(random.dirichlet(np.ones(k)), random.dirichlet(np.ones(k), k), random.dirichlet(np.ones(9), k).T)
    seen, lengths = random.integers(0, 9, 430), np.array([64, 1, 65, 300])
    first, steps, shares = np.zeros(k), np.zeros((k, k)), []
    for part in np.split(seen, np.cumsum(lengths)[:-1]):
        ahead, back = [model.first * model.emit[part[0]]], [np.ones(k)]
        for outcome in part[1:]:
            ahead.append((ahead[-1] @ model.step) * model.emit[outcome])
        for outcome in part[:0:-1]:
            back.insert(0, model.step @ (model.emit[outcome] * back[0]))
        likelihood = ahead[-1].sum()
        shares += [a * b / likelihood for a, b in zip(ahead, back, strict=True)]
        first += shares[-len(part)]
        for t in range(1, len(part)):
            steps += np.outer(ahead[t - 1], model.emit[part[t]] * back[t]) * model.step / likelihood
    for found, expected in zip(model.expected(seen, lengths), (first, steps, shares), strict=True):
        np.testing.assert_allclose(found, expected, atol=1e-9)


def test_language_model_of_repeated_and_missing_rows(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "c d"), (None, "a b"), (None, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for learned, tokens in ((language_model.F.lit(True), 16), (language_model.F.lit(False), 0)):
        found = language_model.score_texts(docs, learned, 1).collect()
        assert sorted(r.n_tokens for r in found) == [1, 1, 3, 3, 4, 4]
        assert all(r.train_tokens == tokens and np.isfinite(r.score) for r in found)
        assert len({r.score for r in found if r.n_tokens == 4}) == 1
    assert language_model.score_texts(docs.limit(0), language_model.F.lit(True)).count() == 0


def test_sequence_likelihood_is_exact():
    random = np.random.default_rng(3)
    model = language_model.States(
        random.dirichlet(np.ones(6)), random.dirichlet(np.ones(6), 6), random.dirichlet(np.ones(9), 6).T
    )
    seen, lengths = random.integers(0, 9, 300), np.array([1, 64, 65, 170])
    for found, part in zip(model.log10_likelihoods(seen, lengths), np.split(seen, np.cumsum(lengths)[:-1]), strict=True):
        now = model.first * model.emit[part[0]]
        for outcome in part[1:]:
            now = (now @ model.step) * model.emit[outcome]
        assert found == pytest.approx(np.log10(now.sum()))


def test_quality_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = quality.single_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    rows = quality.score_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_benchmark_passages_with_substitutions(spark):
    random.seed(6)
    words = [f"w{i}" for i in range(4000)]
    items = [" ".join(random.choices(words, k=n)) for n in (8, 15, 40)]
    changed = items[1].split()
    for i in (2, 7, 12):
        changed[i] = "other"
    texts = [*ODD_TEXTS, f"x y {items[0].upper()}! z", " ".join(changed), " ".join(items[2].split()[10:30]), " ".join(items[2].split()[:7])]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id long, text string")
    found = contamination.benchmark_matches(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(7, 0), (8, 1), (9, 2)}


def test_license_notices(spark):
    texts = [*ODD_TEXTS, "some words before it\nLICENSED under the Apache license, version 2.0\nand some more after it", "the license of the house"]
    found = licenses.license_notices(documents(spark, texts)).collect()
    assert [tuple(r) for r in found] == [(7, 1, "Apache-2.0", 1.0)]


def test_license_texts_versions_and_notices_inside_lines():
    templates = license_templates.license_templates()
    known, full = licenses.Templates(templates, licenses.MIN_DICE), dict(reversed(templates))
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    for text, expected in [
        ("some words\nand in a long line of prose: Released under the MIT License. More words follow it here", [(1, "MIT")]),
        ("Copyright 2020 Acme. All rights reserved.", [(0, "all-rights-reserved")]),
        (gpl, [(0, "GPL-2.0")]),
        (gpl.replace(" ", "\n\n"), [(0, "GPL-2.0")]),
        ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", [(0, "CC-BY-NC-4.0")]),
        ("It is published under the license of the house and reserved for all.", []),
        *((f"x\n{text}", [(1, name)]) for name, text in full.items() if len(text) > 600),
    ]:
        assert [(line, name) for line, name, _ in known.search(text.encode())] == expected, text[:200]


def test_digest_of_kept_lines(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = lines.deduplicated_line_digests(spark, folder).where("n_dropped = 0").limit(5).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(r.kept_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest() for r in rows)
