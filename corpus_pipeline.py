"""From raw documents to packed training sequences, in five stages.

Each stage gets (spark, docs, folder of tables) and returns what is left of ``docs`` with the
same columns; the last returns the packed pieces. ``run`` stores each result as Parquet
before the next stage reads it, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.llm import decontamination, near_duplicates, packing, personal_data, quality_classifier, queries
from zipscope.llm.tables import corpus_table, stored, temporary_tables


def good_documents(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.fit_quality(docs, queries.training_labels(spark, input_dir))
    return quality_classifier.keep_good(docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    found = decontamination.benchmark_overlap(docs, corpus_table(spark, input_dir, "benchmark"), keep=True)
    return found.where("not overlap.contaminated").select(*docs.columns)


def redacted_documents(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind."""
    clean = personal_data.redact_documents(docs, personal_data.fit_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed_documents(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"), end_id=1, size=4096)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("benchmark", uncontaminated_documents),
    ("personal_data", redacted_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """All stages over the documents of a folder. Only the stages' own tables stay in the shared folder."""
    docs = corpus_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = stored(stage(spark, docs, input_dir), f"stage-{name}", keep=True)
    return docs
