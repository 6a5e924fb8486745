"""Linked tokens of two vocabularies against a plain alignment of whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabreport.llm import token_links
from tabreport.llm.encoding import tokenizer_file
from tabreport.llm.token_links import byte_letters, index_links, pair_counts, score_documents

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"


def plain_groups(texts):
    """For each text its groups: the ids of both vocabularies up to the next byte where both have a token end."""
    a, b = Tokenizer.from_file(tokenizer_file(A)), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(B))
    a.encode_special_tokens = True
    letters = byte_letters()
    for text in texts:
        sides = []
        if text:
            tokens = a.encode(" " + text, add_special_tokens=False)
            sides.append([(i, bytes(letters[c] for c in t)) for i, t in zip(tokens.ids, tokens.tokens, strict=True)])
            pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
            sides.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
        if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in sides):
            yield []
            continue
        ends = []
        for side in sides:
            total, at = 0, []
            for _, data in side:
                total += len(data)
                at.append(total)
            ends.append(at)
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            k, m = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append(([x for x, _ in sides[0][i:k]], [x for x, _ in sides[1][j:m]]))
            i, j = k, m
        yield groups


def made_up() -> list[str | None]:
    pick = random.Random(8)
    words = ["the", "The", "don't", "zqx", "naïve", "1234", "%%%%", "▁", "  ", "\n", "a\nb", "<s>", "<|endoftext|>", "東京都", "🙂🙂", "é", "\x00", " x", "　", "zzzz" * 20]
    texts = [None, "", " ", "  two  spaces ", "▁", "a ▁ b", "word", "word"]
    return texts + [" ".join(pick.choice(words[:7] + [pick.choice(words)]) for _ in range(pick.randrange(1, 50))) for _ in range(120)]


@pytest.mark.parametrize("block_docs", [7, 1 << 16])
def test_links_and_counts_match_a_plain_alignment(spark, monkeypatch, block_docs):
    monkeypatch.setattr(token_links, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(token_links, "WORDS_AT_ONCE", 5)
    texts = made_up()
    groups = list(plain_groups(texts))
    links = [Counter((a, b) for left, right in x for a in left for b in right) for x in groups]
    docs = Counter(pair for x in links for pair in x)
    best = defaultdict(int)
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, block string")
    index = index_links(frame, tokenizer_file(A), tokenizer_file(B))
    counts = pair_counts(index)
    total = sum(links, Counter())
    assert {(r.a, r.b): (r.n_docs, r.n_links, r.best) for r in counts.collect()} == {k: (n, total[k], n == best[k[0]]) for k, n in docs.items()}
    rows = {r.doc_id: r for r in score_documents(index, counts).collect()}
    assert len(rows) == len(texts)
    for i, (x, found) in enumerate(zip(groups, links, strict=True)):
        r = rows[i]
        assert r.groups == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in x)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in x), sum(len(b) for _, b in x), len(x), sum(found.values()))
        assert r.count_sum == sum(n * docs[k] for k, n in found.items())
        assert r.n_best == sum(n for k, n in found.items() if docs[k] == best[k[0]])
        assert r.block == "x"
    assert os.path.exists(tokenizer_file(A)) and score_documents(index, counts).where("n_groups = 0").count() >= 3


def test_an_empty_table_gives_no_rows(spark):
    index = index_links(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(A), tokenizer_file(B))
    assert score_documents(index, pair_counts(index)).count() == 0
