"""Document jobs against plain restatements on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tabreport.llm import exchange, near_duplicates
from tabreport.llm.benchmark_overlap import find_benchmark_passages
from tabreport.llm.line_quality import KEEP_ALL, best_labels, judge_documents, learn_line_field
from tabreport.llm.near_duplicates import aligned_words, near_duplicate_classes, without_near_duplicates
from tabreport.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, n: int) -> list[str]:
    """Texts of few distinct words, so that runs of words repeat within and across them."""
    pick = random.Random(seed)
    return [pick.choice([" ", "\n", " \t"]).join(pick.choice("abcdé") for _ in range(pick.randrange(40))) for _ in range(n)]


def frame(spark, texts, extra="chunk"):
    """Documents with a column whose name the jobs use themselves."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"doc_id long, text string, {extra} string")


@pytest.mark.parametrize("chunk_bytes", [200, 1 << 22])
def test_repeated_passages_match_a_plain_count(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(exchange, "CHUNK_BYTES", chunk_bytes)
    texts = [*made_up(3, 60), None, "", "a b a b a b a b", "a b a b a b a b"]
    words = [WORD.findall(t or "") for t in texts]
    runs = Counter(tuple(w[i : i + 7]) for w in words for i in range(len(w) - 6))
    expected = {}
    for i, w in enumerate(words):
        gone = {j + k for j in range(len(w) - 6) if runs[tuple(w[j : j + 7])] > 1 for k in range(7)}
        expected[i] = (len(w), len(gone), [x for j, x in enumerate(w) if j not in gone])
    rows = remove_repeated_passages(frame(spark, texts), window=7).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in rows} == expected
    assert all(r.chunk == "x" for r in rows)
    assert sum(x[1] for x in expected.values()) > 0


@pytest.mark.parametrize("block_bytes", [60, 1 << 20])
def test_benchmark_passages_match_a_plain_search(spark, block_bytes):
    texts, items = [*made_up(5, 50), None, ""], [*made_up(6, 12), "b", "", None]
    windows: dict[tuple, set] = {}
    for i, t in enumerate(items):
        w = WORD.findall(t or "")
        for k in range(max(1, len(w) - 5) if w else 0):
            windows.setdefault(tuple(w[k : k + 6]), set()).add(str(i))
    expected = {}
    for i, t in enumerate(texts):
        w, hit, ids = WORD.findall(t or ""), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if found := windows.get(tuple(w[k : k + size])):
                    hit.update(range(k, k + size))
                    ids |= found
        expected[i] = (len(w), len(hit), sorted(ids), bool(hit))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = find_benchmark_passages(frame(spark, texts, "hits"), benchmark, span=6, gram=3, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows} == expected


def longest_common(a, b) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[-1]))
        row = new
    return row[-1]


def test_alignment_is_the_longest_common_subsequence():
    pick = random.Random(1)
    for _ in range(200):
        a = [pick.randrange(6) for _ in range(pick.randrange(50))]
        b = [x for x in a if pick.random() > 0.1] + [pick.randrange(6) for _ in range(pick.randrange(9))]
        assert aligned_words(np.array(a, np.uint32), np.array(b, np.uint32)) == longest_common(a, b)


def test_similarity_finds_what_is_shifted_far_in_long_texts():
    common = np.arange(18_500, dtype=np.uint32)
    before, after = np.arange(20_000, 21_500, dtype=np.uint32), np.arange(30_000, 31_500, dtype=np.uint32)
    assert near_duplicates.similarity(np.append(before, common), np.append(common, after)) == 0.925


def test_similarity_is_exact_where_texts_are_alike():
    pick = random.Random(8)
    for _ in range(300):
        a = [pick.randrange(30) for _ in range(pick.randrange(1, 60))]
        b = [pick.randrange(30)] * pick.randrange(4) + [x for x in a if pick.random() > 0.1] + [pick.randrange(30)] * pick.randrange(4)
        share = longest_common(a, b) / max(len(a), len(b))
        found = near_duplicates.similarity(np.array(a, np.uint32), np.array(b, np.uint32))
        assert found == share if share >= 0.8 else found < 0.8


def test_near_copies_share_a_class_and_one_stays(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    base = [pick.choice(words) for _ in range(300)]
    near = [x if i % 60 else "changed" for i, x in enumerate(base)]
    other = [pick.choice(words) for _ in range(300)]
    texts = [" ".join(other), " ".join(base), "\n".join(base), " ".join(near), None, "", "short", "short"]
    docs = frame(spark, texts, "node")
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert classes == {0: 0, 1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6}
    kept = without_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 4, 5, 6]
    assert kept.columns == docs.columns
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_different_texts_stay_if_their_keys_are_null_or_repeated(spark):
    rows = [(None, "one text"), (None, "another"), (None, "a third"), (7, "the fourth"), (7, "number five"), (7, "number\nfive")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(" ".join(r.text.split()) for r in kept) == ["a third", "another", "number five", "one text", "the fourth"]


@pytest.mark.parametrize("block_bytes", [1 << 18, 16 << 20])
def test_copies_that_resemble_only_their_original_share_its_class(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    pick = random.Random(5)
    base = [f"w{pick.randrange(5000)}" for _ in range(2000)]
    copies = []
    for n in range(20):
        copy = list(base)
        for start in pick.sample(range(0, 2000, 60), 5):
            copy[start : start + 60] = [f"new{n}-{start}-{i}" for i in range(len(copy[start : start + 60]))]
        copies.append(" ".join(copy))
    docs = frame(spark, [" ".join(base), *copies, "something else"])
    classes = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert classes == {**dict.fromkeys(range(21), 0), 21: 21}


def test_base_counts_and_verdict(spark):
    good = "\n".join(f"Line {i} has plain words that tell something new{i}." for i in range(9))
    table = "\n".join(" | ".join(f"cell{i}{j}" for j in range(9)) for i in range(9))
    docs = frame(spark, [good + f" {i}" if i % 2 else table + f" {i}" for i in range(40)] + [None, "a b\na b\n\n*é", " ".join(["x y"] * 20)], "kept")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(None, 1), (3, None)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in judge_documents(docs, learn_line_field(docs, labels)).collect()}
    assert [rows[i].kept for i in range(40)] == [bool(i % 2) for i in range(40)]
    assert (rows[40].n_words, rows[40].base_failed, rows[40].kept) == (0, True, False)
    assert (rows[41].n_words, rows[41].word_chars, rows[41].n_symbols, rows[41].n_dup_lines, rows[41].n_repeat_words) == (5, 6, 1, 1, 0)
    assert (rows[42].n_repeat_words, rows[42].base_failed) == (40, True)
    assert learn_line_field(docs, labels.limit(0)) is KEEP_ALL


def test_viterbi_finds_the_best_of_all_label_sequences():
    random_ = np.random.default_rng(4)
    steps, first = random_.normal(size=(2, 2)), np.array([0, 3, 3, 8])
    scores = random_.normal(size=(8, 2))
    labels = best_labels(KEEP_ALL._replace(steps=steps), scores, first)
    for a, b in ((0, 3), (3, 8)):
        value = lambda x, a=a: sum(scores[a + i, y] for i, y in enumerate(x)) + sum(steps[y, z] for y, z in zip(x, x[1:], strict=False))
        every = [[n >> i & 1 for i in range(b - a)] for n in range(2 ** (b - a))]
        assert labels[a:b].tolist() == max(every, key=value)
