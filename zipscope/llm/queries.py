"""The corpus operators over whole tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zipscope.llm import decontamination, fill_in_middle, near_duplicates, packing, personal_data, quality_classifier, quality_rules, repeated_text, secret_scan, source_mixing, token_files, toxicity, vector_codes
from zipscope.llm.tables import corpus_table, new_folder, stored


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _fold():
    """0 to 3, from the checksum of a document's id as text; 2 is held out of every fit."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4))


def training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Labels of the folds that models may learn from."""
    return corpus_table(spark, input_dir, "labels").where(_fold() != 2)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels of three of four folds."""
    docs = corpus_table(spark, input_dir, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, input_dir))
    return toxicity.score_toxicity(docs, model).select("doc_id", (_fold() == 2).alias("held_out"), "score", "predicted")


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Credential spans of each document."""
    return secret_scan.scan_secrets(corpus_table(spark, input_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Words of each document that occur as benchmark passages."""
    return decontamination.benchmark_overlap(corpus_table(spark, input_dir, "documents"), corpus_table(spark, input_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Personal data in each document."""
    docs = corpus_table(spark, input_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.fit_personal_data(docs))


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labels of three of four folds."""
    docs = corpus_table(spark, input_dir, "documents")
    model = quality_classifier.fit_quality(docs, training_labels(spark, input_dir))
    scored = quality_classifier.score_quality(docs, model, F.col("doc_id")).withColumnRenamed("keep", "doc_id")
    return scored.select("doc_id", (_fold() == 2).alias("held_out"), "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group of near duplicates of each document, and its number of links."""
    return near_duplicates.near_duplicates(corpus_table(spark, input_dir, "documents"))


def repeats_removed(spark: SparkSession, input_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more that occur elsewhere."""
    return repeated_text.remove_repeats(corpus_table(spark, input_dir, "documents"))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(corpus_table(spark, input_dir, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=1, size=4096)


def judged_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return quality_rules.apply_rules(corpus_table(spark, input_dir, "documents"))


def token_corpus(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the token corpus and list its documents as read back from the files."""
    docs = corpus_table(spark, input_dir, "documents")
    return token_files.encode_corpus(spark, docs, new_folder(spark, "tokens"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def vector_compression(spark: SparkSession, input_dir: str) -> DataFrame:
    """Code of each embedding in eight bytes, with its error and that of its label."""
    whole = vector_codes.whole_vectors(corpus_table(spark, input_dir, "embeddings"))
    codebooks = vector_codes.fit_codebooks(whole)
    encoded = vector_codes.with_group_error(stored(vector_codes.encode_vectors(whole, codebooks), "vector-codes"))
    digest = F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256")
    return encoded.select(F.col("id").alias("vec_id"), "code", "error", F.col("group_error").alias("label_error"), digest)


def gap_filling_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Form and checksums of each document arranged for filling in its middle, and of the text restored from it."""
    arranged = fill_in_middle.fill_in_middle(corpus_table(spark, input_dir, "documents"))
    restored = fill_in_middle.restore_texts(arranged)
    return restored.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("output", 256).alias("restored_sha256"))


def mixed_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """How many words a mix takes of each document; sources weigh 5, 2, 1 in turn and repeat at most three times."""
    sized = source_mixing.sized_documents(corpus_table(spark, input_dir, "documents"), F.array("source"))
    patterns = source_mixing.pattern_sizes(sized)
    sizes = source_mixing.source_sizes(patterns)
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sizes)}
    targets = source_mixing.source_targets(sizes, weights, sum(sizes.values()))
    mixed = source_mixing.mix_sources(sized, patterns, targets)
    return source_mixing.with_source_targets(mixed, patterns, sizes, targets).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
