"""Byte-level encoding and decoding against the tiktoken library, on made-up texts."""

from __future__ import annotations

import random

import tiktoken
from pyspark.sql import functions as F

from tabreport.llm.byte_pairs import decoded, encode_texts, read_ranks
from tabreport.llm.encoding import tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def made_up() -> list[str | None]:
    pick = random.Random(12)
    words = ["the", "don't", "we'll", "Zqxj", "naïve", "12345", "%%%%", "  ", "\n\n", "\t", "\x00\x01", "<|endoftext|>", "東京都", "🙂🙂", "٣٤", "é", " ", "　", "ⅷ"]
    newer = ["Ꟁb", "\U00031350\U00031351", "\U00011f50"]  # letters and digits that came with Unicode 14 and 15
    texts: list[str | None] = [None, "", " ", "a", "  a  ", "a" * 300, *newer, "x " + newer[0] + newer[1] + " 1" + newer[2]]
    texts += ["".join(pick.choice(words) + pick.choice([" ", ""]) for _ in range(pick.randrange(1, 40))) for _ in range(150)]
    return texts + ["".join(chr(pick.choice([pick.randrange(1, 0x250), pick.randrange(0x250, 0xD800)])) for _ in range(30)) for _ in range(50)]


def test_ids_and_bytes_match_the_library(spark):
    texts = made_up() * 2
    encoding = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks={x: i for i, x in enumerate(read_ranks(RANKS))}, special_tokens={})
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    encoded = encode_texts(docs, RANKS).withColumn("back", decoded(F.col("ids"), RANKS))
    rows = encoded.collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == encoding.encode_ordinary(r.text or ""), r.text
        assert bytes(r.back).decode() == (r.text or "") and r.words == "x"


def test_an_empty_table_gives_no_rows(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
