"""Token ids in binary files, with a minimal perfect hash index for access by document key.

Documents are written in ascending key order. A shard file holds nothing but the ids of its
documents, little-endian and unsigned, two bytes each where the vocabulary allows it. Beside the shards:

- ``documents``: key, shard, offset and length of every document, in the order of the files;
- ``index``: for each part of the keys, a minimal perfect hash function (levels of bits, where a
  key takes the first bit that it has to itself) and, in the order it gives, a fingerprint of each
  key and where its ids lie. A lookup costs the same however many documents there are.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreport.llm.encoding import text_encoder
from tabreport.llm.rows import slices
from tabreport.llm.words import mixed

SHARD_BYTES = 32 << 20
PART_KEYS = 200_000
ROOM = 1.5  # bits for each key at a level
SLOT = np.dtype([("print", "<u4"), ("shard", "<i4"), ("offset", "<i8"), ("length", "<i8")])


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or an address."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", folder))


def _writer(folder: str, tokenizer: str, end_id: int, kind: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        store.create_dir(f"{path}/ids", recursive=True)
        shard, encoder, at = TaskContext.get().partitionId(), text_encoder(tokenizer), 0
        # Each attempt has a file of its own; the rows of the one that succeeds name it.
        name = f"{shard:06d}-{uuid.uuid4().hex}.ids"
        with store.open_output_stream(f"{path}/ids/{name}") as out:
            for rows in slices(batches, "text"):
                ids, before = encoder.encode(rows.field("text"), end_id)
                out.write(ids.astype(kind).tobytes())
                yield pa.RecordBatch.from_arrays([rows.field("key"), pa.array(np.full(len(rows), shard), pa.int32()), pa.array([name] * len(rows)), pa.array(at + before[:-1]), pa.array(np.diff(before))], names=["key", "shard", "file", "offset", "length"])
                at += len(ids)

    return run


def levels_of(keys: np.ndarray, prints: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Sizes and bits of the levels of a minimal perfect hash function over distinct (key hash, fingerprint)."""
    sizes, bits, left = [], [], np.arange(len(keys))
    while len(left):
        size = max(8, int(ROOM * len(left)))
        place = level_places(keys[left], prints[left], len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        sizes.append(size)
        bits.append(alone)
        left = left[~alone[place]]
    return sizes, np.concatenate(bits) if bits else np.empty(0, bool)


def level_places(keys: np.ndarray, prints: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(keys ^ mixed(prints.astype(np.uint64) + np.uint64(level << 32))) % np.uint64(size)).astype(np.int64)


def slots_of(keys: np.ndarray, prints: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each key, -1 for keys that no level has a bit for."""
    before, start = np.cumsum(bits) - bits, 0
    slots, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
    for level, size in enumerate(sizes):
        place = start + level_places(keys[left], prints[left], level, size)
        found = bits[place]
        slots[left[found]] = before[place[found]]
        left, start = left[~found], start + size
    return slots


def _built(table: pa.Table) -> pa.Table:
    keys = table["hash"].to_numpy().view(np.uint64)
    prints = table["print"].to_numpy().view(np.uint32)
    sizes, bits = levels_of(keys, prints)
    entries = np.empty(len(keys), SLOT)
    at = slots_of(keys, prints, sizes, bits)
    for name, values in (("print", prints), ("shard", table["shard"]), ("offset", table["offset"]), ("length", table["length"])):
        entries[name][at] = values
    return pa.table({"part": table["part"][:1], "sizes": pa.array([sizes], pa.list_(pa.int64())), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()), "slots": pa.array([entries.tobytes()], pa.binary())})


def _hashed(keys: DataFrame, parts: int) -> DataFrame:
    return keys.withColumns({"hash": F.xxhash64("key"), "print": F.hash("key"), "part": F.pmod(F.xxhash64(F.lit(7), "key"), F.lit(parts)).cast("int")})


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending key order, and their index.

    ``folder`` is new and can be reached by all executors. A null text counts as empty. Rows with
    a null key come first and have no entry in the index; of rows with the same key, which lie
    next to each other, the index finds the first.
    """
    n, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()
    kind = "<u2" if max(end_id, text_encoder(tokenizer).tokenizer.get_vocab_size() - 1) < 1 << 16 else "<u4"
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"), F.xxhash64(F.monotonically_increasing_id()).alias("tie"))
    ordered = rows.repartitionByRange(int(max(1, -(-(size + 64 * n) // SHARD_BYTES))), "key", "tie").sortWithinPartitions("key", "tie")
    schema = f"key {docs.schema[key].dataType.simpleString()}, shard int, file string, offset long, length long"
    written = ordered.select(F.struct("key", "text").alias("row")).mapInArrow(_writer(folder, tokenizer, end_id, kind), schema)
    written.withColumn("id_bytes", F.lit(int(kind[-1]))).write.parquet(f"{folder}/documents")
    listed = docs.sparkSession.read.parquet(f"{folder}/documents").where("key is not null")
    parts = max(1, -(-n // PART_KEYS))
    first = listed.groupBy("key").agg(F.min(F.struct("shard", "offset", "length")).alias("at")).select("key", "at.*")
    index = _hashed(first, parts).drop("key").groupBy("part").applyInArrow(_built, "part int, sizes array<long>, bits binary, slots binary")
    index.withColumn("parts", F.lit(parts)).write.parquet(f"{folder}/index")


def _found(keys: pa.Table, index: pa.Table) -> pa.Table:
    hashes, prints = keys["hash"].to_numpy().view(np.uint64), keys["print"].to_numpy().view(np.uint32)
    slots = np.full(len(keys), -1, np.int64)
    entries = np.zeros(1, SLOT)
    if len(index):
        sizes = index["sizes"][0].as_py()
        bits = np.unpackbits(np.frombuffer(index["bits"][0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
        slots, entries = slots_of(hashes, prints, sizes, bits), np.frombuffer(index["slots"][0].as_py(), SLOT)
    known = (slots >= 0) & (entries["print"][slots] == prints)
    at = entries[slots[known]]
    return pa.table({"key": keys["key"].filter(pa.array(known)), **{x: np.ascontiguousarray(at[x]) for x in ("shard", "offset", "length")}})


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = opened(folder)
        name, source = None, None
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part, ids = batch.slice(first, 1000), []
                for file, offset, length, size in zip(*(part[x].to_pylist() for x in ("file", "offset", "length", "id_bytes")), strict=True):
                    if file != name:
                        if source:
                            source.close()
                        name, source = file, store.open_input_file(f"{path}/ids/{file}")
                    ids.append(np.frombuffer(source.read_at(size * length, size * offset), f"<u{size}").astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays([part["key"], part["start"], part["length"], pa.array(ids, pa.binary())], names=["key", "start", "length", "ids"])
        if source:
            source.close()

    return run


def read_token_files(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """The documents named by the only column of ``keys``: key, ``start`` (ids in all files before it), ``length`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit. A key asked for twice comes twice; null and unknown
    keys give no row (one unknown key in four billion is taken for another).
    """
    key = keys.columns[0]
    index, listed = spark.read.parquet(f"{folder}/index"), spark.read.parquet(f"{folder}/documents")
    parts = (index.select("parts").first() or [1])[0]
    asked = _hashed(keys.select(F.col(key).alias("key")).where("key is not null"), parts)
    kind = keys.schema[key].dataType.simpleString()
    found = asked.groupBy("part").cogroup(index.groupBy("part")).applyInArrow(_found, f"key {kind}, shard int, offset long, length long")
    shards = listed.groupBy("shard", "file", "id_bytes").agg(F.sum("length").alias("size"))
    before = F.sum("size").over(Window.orderBy("shard")) - F.col("size")  # one row per shard
    placed = found.join(shards.withColumn("before", before), "shard").withColumn("start", F.col("before") + F.col("offset"))
    ordered = placed.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return ordered.select("key", "file", "offset", "length", "id_bytes", "start").mapInArrow(_reader(folder), f"key {kind}, start long, length long, ids binary").withColumnRenamed("key", key)
