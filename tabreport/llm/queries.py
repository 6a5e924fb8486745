"""Training-data jobs over stored tables, with their production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreport.llm.attention_model import score_documents
from tabreport.llm.benchmark_overlap import find_benchmark_passages
from tabreport.llm.byte_pairs import decoded, encode_texts
from tabreport.llm.encoding import tokenizer_file
from tabreport.llm.line_quality import judge_documents, learn_line_field
from tabreport.llm.near_duplicates import near_duplicate_classes
from tabreport.llm.page_text import extract_text
from tabreport.llm.repeated_passages import remove_repeated_passages
from tabreport.llm.sequence_packing import SEQUENCE_TOKENS, pack_pieces, packing_groups, token_pieces
from tabreport.llm.token_counts import count_tokens
from tabreport.llm.token_files import read_token_files, write_token_files
from tabreport.llm.token_links import index_links, pair_counts
from tabreport.llm.token_links import score_documents as score_links
from tabreport.session import work_dir
from tabreport.sources.tables import table_path

END_OF_TEXT = 49407  # <|endoftext|> of the default vocabulary file


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is covered by passages of benchmark items, and by which items."""
    found = find_benchmark_passages(texts(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark")))
    items = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items, "contaminated")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of each document, named by its least document."""
    return near_duplicate_classes(texts(spark, tables_dir)).select("doc_id", "class_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base counts of each document and whether its lines are mostly content."""
    docs = texts(spark, tables_dir)
    judged = judge_documents(docs, learn_line_field(docs, spark.read.parquet(table_path(tables_dir, "labels"))))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_words")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document before and after removing passages found elsewhere, and a digest of the rest."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeated_passages(texts(spark, tables_dir)).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2,048 tokens."""
    docs = texts(spark, tables_dir)
    pieces = token_pieces(docs, tokenizer_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, packing_groups(docs)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    counted = count_tokens(texts(spark, tables_dir), tokenizer_file())
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, look every document up there, and describe what is read."""
    docs, folder = texts(spark, tables_dir), work_dir(spark, "token-files")
    write_token_files(docs, folder, tokenizer_file(), end_id=1)
    found = read_token_files(spark, folder, docs.select("doc_id"))
    return found.select("doc_id", "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of each document by a model that learns from four fifths of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = texts(spark, tables_dir).withColumn("held_out", F.coalesce(fold == 1, F.lit(False)))
    scored = score_documents(docs, "held_out", tokenizer_file(), END_OF_TEXT)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of each page."""
    return extract_text(spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "html")).select("page_id", "text")


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how common their links are in all documents."""
    digest = lambda x: F.when(x == "", "").otherwise(F.sha2(x, 256))
    index = index_links(texts(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), groups=digest)
    scored = score_links(index, pair_counts(index))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents by byte-level merges, decode them again, and describe both results."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(texts(spark, tables_dir), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                          F.sha2(decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"))
