"""Periodic runs against a plain search over all periods, on made-up texts."""

from __future__ import annotations

import random

from tabreport.llm.periodic_runs import collapse_runs, describe_runs


def plain_runs(words: list[str], copies: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """Every stretch with a smallest period that can't be extended, found by trying each period."""
    found = []
    for period in range(1, len(words) // copies + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            part = words[start : end + period]
            smaller = any(part[p:] == part[:-p] for p in range(1, period))
            if end > start and len(part) >= max(least, copies * period) and not smaller:
                found.append((start, len(part), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda x: (x[0], x[2]))


def made_up() -> list[str | None]:
    pick = random.Random(4)
    texts: list[str | None] = [None, "", " \n\t", "a", "a a a a a a", "a a a a a", "x " * 90, "a b " * 30 + "c " + "b a " * 30]
    for _ in range(150):
        words = [pick.choice("abé"[: pick.randrange(1, 4)]) for _ in range(pick.randrange(60))]
        period, start = pick.randrange(1, 6), pick.randrange(20)
        for i in range(start + period, min(len(words), start + 35)):
            words[i] = words[i - period]
        texts.append(pick.choice([" ", "\n", " \t "]).join(words))
    return texts * 2


def test_runs_and_collapsed_texts_match_a_plain_search(spark):
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts) and all(r["row"] == "x" and r.text == texts[r.doc_id] for r in rows)
    for r in rows:
        words = (r.text or "").split()
        runs = plain_runs(words)
        assert [(x.start, x.length, x.period) for x in r.runs] == runs
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert sum(len(r.runs) for r in rows) > 100


def test_the_run_with_most_copies_is_described(spark):
    docs = spark.createDataFrame([(1, "z a b a b a b a b a c c c c c c"), (1, None)], "doc_id long, text string")
    first, second = sorted(describe_runs(docs).collect(), key=lambda r: -r.n_runs)
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (2, 10 + 0, 6, 1, 6000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
    assert describe_runs(docs.limit(0)).count() == 0
