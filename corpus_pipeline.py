"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it kept, from Parquet files in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreport.llm.benchmark_overlap import find_benchmark_passages
from tabreport.llm.encoding import tokenizer_file
from tabreport.llm.line_quality import judge_documents, learn_line_field
from tabreport.llm.near_duplicates import without_near_duplicates
from tabreport.llm.repeated_passages import remove_repeated_passages
from tabreport.llm.sequence_packing import pack_pieces, packing_groups, token_pieces
from tabreport.llm.staging import staged
from tabreport.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough, not repetitive, and mostly made of content lines."""
    field = learn_line_field(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return judge_documents(docs, field).where("kept").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs).select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages that are found elsewhere; a text that had nothing else goes."""
    left = remove_repeated_passages(docs).where("n_removed < n_words or n_words = 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where("not contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its training sequence and place there."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file())
    return pack_pieces(pieces, packing_groups(docs))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_passages", drop_test_items),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
