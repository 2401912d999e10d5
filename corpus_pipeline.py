"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept.  Every stage but the last returns the columns of
`documents`; the last one returns the places of all document pieces in training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontaminate import remove_benchmark_text
from tidemark.llm.jaccard_join import similar_documents
from tidemark.llm.packing import pack_documents
from tidemark.llm.quality import score_texts, train_on_texts
from tidemark.llm.secret_scan import redact, scan_secrets
from tidemark.plans.warehouse import Warehouse


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Bring n_chars in line with changed texts, in the columns and types of `docs`."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_fit_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects."""
    model = train_on_texts(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_texts(docs, model).where("unfit_score < 0.5").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    kept = similar_documents(docs).where("doc_id <=> component_id").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return _measured(remove_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")), docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _measured(redact(scan_secrets(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in training sequences of 1,024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_fit_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", cut_benchmark_text),
    ("secret scans", hide_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's output is written and read back."""
    tables = Warehouse.for_run(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        docs = tables.write(stage(spark, docs, sf_dir), "pipeline", f"stage{place}")
    return docs
