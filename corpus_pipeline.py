"""Five-stage pipeline from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` holds the
``documents`` and ``labels`` tables used to train the two quality models. Each result is written to shared storage and
read back, so losing an executor recomputes at most part of one stage. All stages except the last preserve their input
columns, including any extra ones, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormlane.llm import (
    line_quality,
    packing,
    personal_data,
    quality_rules,
    queries,
    simhash,
)
from stormlane.scratch import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or unlike those labelled good. Duplicates get the same outcome."""
    return quality_rules.filter_by_rules(
        docs, queries.fit_ngram_ratios(spark, docs, sf_dir)
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, blank or mostly low-quality lines. Duplicates get the same outcome.

    The model is trained on the unfiltered documents, since the rules have removed most negative examples from ``docs``.
    """
    return line_quality.filter_by_quality(docs, queries.fit_line_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped, and null texts stay null."""
    return personal_data.redact(docs, queries.fit_span_model(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with token ids and positions in 2,048-token sequences. Null text yields only EOS."""
    return packing.pack(queries.build_token_chunks(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the chunks for ``packing.assemble_sequences``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
