"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes a session, the documents that
the step before kept, and the folder of tables; all but the last return
documents with the columns they got. ``run`` writes each step's result to the
shared work folder and reads it again, so a lost executor never costs more
than one step.

No step fails on empty tables, null or empty texts, very long ones, or extra
columns, whatever their names. Documents without a text pass every step and
give one piece of one token. Rows that repeat a document are judged alike, and
the near-copy step keeps one of them; rows without a doc_id all stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from berthlake.llm.contamination import find_benchmark
from berthlake.llm.near_text import near_copies
from berthlake.llm.packing import pack_documents
from berthlake.llm.privacy import cleaned, find_personal_data
from berthlake.llm.queries import END_ID, contaminated, word_tokenizer
from berthlake.llm.toxicity import grade_toxicity, learn_severity
from berthlake.session import new_work_dir
from berthlake.sources.tables import read_table


def _plain(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Documents under column names that no operator adds, and the columns that give them their own names back."""
    names = {c: c if c in ("doc_id", "text") else f"document_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    docs, own = _plain(docs)
    model = learn_severity(docs, read_table(spark, sf_dir, "labels"))
    return grade_toxicity(docs, model, keep=tuple(docs.columns)).where("not toxic").select(*own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group that shares 80 percent of its shingles or more.

    Signatures of such documents differ in over 29 places once in about 10^6 pairs.
    Of rows with the same doc_id and text one stays.
    """
    copies = near_copies(docs, similarity=80, distance=29).where("not kept").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once.select(*docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    docs, own = _plain(docs)
    found = find_benchmark(docs, read_table(spark, sf_dir, "benchmark"), keep=tuple(docs.columns))
    return found.where(~contaminated()).select(*own)


def clean_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it replaced in their texts."""
    docs, own = _plain(docs)
    found = find_personal_data(docs, keep=tuple(docs.columns))
    return found.withColumn("text", cleaned(F.col("text"), F.col("pii_spans"))).select(*own)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids as pieces of sequences of 4096."""
    return pack_documents(docs, word_tokenizer(), END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("personal data", clean_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
