"""Byte-level BPE in Spark's own functions: texts to token ids and back to bytes.

A text is split into words, and a word is encoded by a fold: it starts as one symbol for each of its
bytes, and every step joins the two neighbours whose merge has the lowest rank, found in a constant
map of ranks. A symbol is a character whose code point stands for the id, so a word's state is a
short string. The most frequent words of the corpus are encoded once and looked up by all texts;
other words are encoded where they stand. Decoding joins the byte pieces of the ids.
"""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Callable, Iterable
from zlib import crc32

import numpy as np
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabreport.llm.rows import packed, unpacked
from tabreport.llm.staging import staged

# How a text is split into words; L and N stand for letters and numbers.
WORDS = r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?[L]+| ?[N]+| ?[^\sLN]+|\s+(?!\S)|\s+"
KNOWN_WORDS = 120_000
KNOWN_BYTES = 64
BUCKET_KEYS = 4
FIRST = 0x10000  # the symbol of id 0; ids follow in order
EDGE = "\x01"  # stands on both sides of a word and merges with nothing
NO_MERGE = "\U0010ffff"  # greater than any symbol


def read_ranks(path: str) -> list[bytes]:
    """The bytes of each token, by rank."""
    with open(path, "rb") as file:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, file)}
    return [ranks[i] for i in range(len(ranks))]


def character_ranges(kind: str) -> str:
    """All characters of a Unicode class as ranges, by the tables of the tiktoken library."""
    every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    found = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={}).encode_ordinary(every)
    points = np.array([*map(ord, bytes(found).decode())])
    cuts = np.flatnonzero(np.diff(points) > 1)
    return "".join(f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in zip(points[[0, *(cuts + 1)]], points[[*cuts, -1]], strict=True))


def words_of(text: Column) -> Column:
    """The words of a text; letters that are newer than the JVM's Unicode tables are named one by one."""
    split = lambda letters, numbers: F.regexp_extract_all(text, F.lit(WORDS.replace("L", letters).replace("N", numbers)), F.lit(0))
    newer = text.rlike(r"\p{Cn}")
    return F.when(newer, split(character_ranges(r"\p{L}+"), character_ranges(r"\p{N}+"))).otherwise(split(r"\p{L}", r"\p{N}"))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def constant_map(items: Iterable[tuple[str, str]]) -> Callable[[Column], Column]:
    """A lookup in a map that is part of the query; null without the key.

    Spark searches a map from its first entry on, so keys are dealt to many small maps.
    """
    items = list(items)
    maps: list[dict[str, str]] = [{} for _ in range(len(items) // BUCKET_KEYS + 1)]
    for key, value in items:
        maps[crc32(key.encode()) % len(maps)][key] = value
    table = F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), "array<map<string, string>>")
    return lambda key: F.try_element_at(F.get(table, (F.crc32(key.cast("binary")) % len(maps)).cast("int")), key)


def merges(tokens: list[bytes]) -> Iterable[tuple[str, str]]:
    """Every two symbols that merge, and the symbol that they become."""
    ranks = {token: i for i, token in enumerate(tokens)}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            if token[:i] in ranks and token[i:] in ranks:
                yield chr(FIRST + ranks[token[:i]]) + chr(FIRST + ranks[token[i:]]), chr(FIRST + rank)


def word_encoder(tokens: list[bytes]) -> Callable[[Column], Column]:
    """Encode a word to symbols by merging neighbours, lowest rank first and from the left."""
    lookup = constant_map(merges(tokens))
    single = {token[0]: chr(FIRST + i) for i, token in enumerate(tokens) if len(token) == 1}
    latin, symbols = "".join(map(chr, single)), "".join(single.values())

    def merged(x: Column) -> Column:
        """What the two pairs around a new symbol merge to, or all pairs of a word at its first step."""
        last = F.when(x["old"] == 0, F.length(x["ids"]) - 1).otherwise(x["at"] + 1)
        return F.array_join(F.transform(F.sequence(x["at"], last), lambda i: F.coalesce(lookup(F.substring(x["ids"], i, F.lit(2))), F.lit(NO_MERGE))), "")

    def step(state: Column, _: Column) -> Column:
        # ``next`` holds what each symbol and the one after it merge to; it is empty before the first step.
        def join(least: Column) -> Column:
            new, at = least == "", F.instr(state["next"], least)
            changed = F.struct(
                F.when(new, state["ids"]).otherwise(F.overlay(state["ids"], least, at, F.lit(2))).alias("ids"),
                F.when(new, 1).otherwise(at - 1).alias("at"), F.when(new, 0).otherwise(3).alias("old"))
            return let(changed, lambda x: F.struct(x["ids"].alias("ids"), F.overlay(state["next"], merged(x), x["at"], x["old"]).alias("next")))

        return let(F.array_min(F.split(state["next"], "")), lambda least: F.when(least == NO_MERGE, state).otherwise(join(least)))

    def encode(word: Column) -> Column:
        ids = F.concat(F.lit(EDGE), F.translate(F.decode(F.encode(word, "UTF-8"), "ISO-8859-1"), latin, symbols), F.lit(EDGE))
        first = F.struct(ids.alias("ids"), F.lit("").alias("next"))
        return F.aggregate(F.sequence(F.lit(0), F.octet_length(word)), first, step, lambda x: F.substring(x["ids"], F.lit(2), F.length(x["ids"]) - 2))

    return encode


def frequent_words(words: DataFrame, most: int = KNOWN_WORDS) -> DataFrame:
    """At most ``most`` of the most frequent values of the column ``word``; ties at the border stay out together."""
    counted = words.where(F.octet_length("word") <= KNOWN_BYTES).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = staged(counted.withColumn("level", F.floor(F.log2("n") * 8).cast("int")), "word-counts")
    total, border = 0, math.inf
    for level, n in sorted(counted.groupBy("level").count().collect(), reverse=True):  # a few hundred levels at most
        total += n
        if total > most:
            break
        border = level
    return counted.where(F.col("level") >= F.lit(float(border))).select("word")


def encode_texts(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``ids``: the tokens of every whole text by a file of byte-level ranks, without special tokens.

    Each token must be what its own bytes merge to, as in every trained vocabulary. Null and empty
    texts have no ids. An input column named ``ids`` is replaced.
    """
    encode = word_encoder(read_ranks(ranks))
    split = docs.select(packed(docs)).withColumn("words", words_of(F.coalesce(F.col("row").getField(text), F.lit(""))))
    frequent = frequent_words(split.select(F.explode("words").alias("word")))
    encoded = frequent.select("word", encode(F.col("word")).alias("symbols")).toArrow()
    known = constant_map(zip(encoded["word"].to_pylist(), encoded["symbols"].to_pylist(), strict=True))
    symbols = F.array_join(F.transform("words", lambda w: F.coalesce(known(w), encode(w))), "")
    ids = F.transform(F.filter(F.split("symbols", ""), lambda c: c != ""), lambda c: F.ascii(c) - FIRST)
    return unpacked(split.select("row", symbols.alias("symbols")).withColumn("ids", ids), ["ids"])


def decoded(ids: Column, ranks: str) -> Column:
    """The bytes that a column of token ids stands for."""
    pieces = F.from_json(F.lit(json.dumps([x.hex() for x in read_ranks(ranks)])), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""))
