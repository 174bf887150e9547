"""The corpus jobs over a folder of tables: ``documents``, ``benchmark``, ``embeddings``, ``labels``, ``pages``.

Each function takes a session and the folder and returns one result with a row
per document, piece, vector or conversation. Tokenizer files are read from the
folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from berthlake.sources.tables import read_table

from .contamination import find_benchmark
from .language import identify_language, learn_languages
from .lengths import encoded_lengths, length_histogram
from .near_text import near_copies
from .near_vectors import near_vectors
from .packing import pack_documents
from .phrases import mine_phrases
from .privacy import KINDS, find_personal_data, named_spans
from .repeats import remove_repeats
from .tokens import read_tokenizer
from .toxicity import grade_toxicity, learn_severity
from .urls import judge_urls

#: End-of-document id of packed sequences.
END_ID = 2
#: Hosts and paths whose pages are known to be wanted or not.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def word_tokenizer() -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: which piece stands where."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), word_tokenizer(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens kept under every context limit, over all documents."""
    return length_histogram(encoded_lengths(read_table(spark, tables_dir, "documents"), word_tokenizer()))


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, and whether they are a twentieth of it or more."""
    found = find_benchmark(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", F.col("bench_words").alias("n_words"), F.col("bench_hit_words").alias("n_hit"),
        F.size("bench_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "bench_items"), 256).alias("items_sha256"), contaminated().alias("contaminated"),
        F.size("bench_near").cast("long").alias("n_near"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier document holds."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles or more."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.9 or more."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document, learned from ``labels``."""
    docs = read_table(spark, tables_dir, "documents")
    return grade_toxicity(docs, learn_severity(docs, read_table(spark, tables_dir, "labels")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; the rest is held out to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = learn_languages(docs.where(~held_out))
    return identify_language(docs, known).select("doc_id", held_out.alias("held_out"), "lang_pred",
                                                 F.col("lang_score").alias("score"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document, and the words beside it that reveal it."""
    spans = F.col("pii_spans")
    by_form = F.filter(spans, lambda s: s.kind < 4)
    count = lambda k: F.size(F.filter(spans, lambda s: s.kind == k)).cast("long").alias(f"n_{KINDS[k]}")
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *(count(k) for k in range(4)), F.sha2(named_spans(by_form), 256).alias("base_sha256"),
        named_spans(spans).alias("spans"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most firmly."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page, by rules and by the path templates of its host."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def contaminated() -> Column:
    """Whether benchmark passages make up a twentieth of a document's words or more."""
    return (F.col("bench_hit_words") > 0) & (20 * F.col("bench_hit_words") >= F.col("bench_words"))
