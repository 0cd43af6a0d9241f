"""Corpus operators exposed as ``(spark, data_dir)`` query functions with production settings.

``data_dir`` contains the ``documents``, ``labels`` and ``pages`` Parquet tables. Vocabularies are loaded from
``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormlane.llm import (
    bpe,
    line_quality,
    packing,
    personal_data,
    quality_rules,
    simhash,
    token_files,
    wrappers,
)
from stormlane.llm.personal_examples import generate_synthetic_examples
from stormlane.llm.tokenizing import DocumentTokenizer, vocabulary_path
from stormlane.operators.joins import lookup
from stormlane.scratch import new_scratch_path
from stormlane.sources.files import StoragePath

# Below this input size per core, Spark creates fewer read tasks than there are cores.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table. Text processing is expensive, so repartition it if it is too small to give each core a split."""
    path = f"{data_dir}/{table}.parquet"
    num_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(num_cores)
        if StoragePath(spark, path).size() < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def fit_ngram_ratios(
    spark: SparkSession, corpus_df: DataFrame, data_dir: str
) -> quality_rules.NgramRatios:
    """Fit n-gram likelihood ratios between the documents labelled high quality in ``data_dir`` and a raw corpus."""
    trusted_ids_df = (
        read_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )
    trusted_df = lookup(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        trusted_ids_df,
        ["doc_id"],
        "semi",
    )
    return quality_rules.NgramRatios.fit(corpus_df, trusted_df)


def fit_line_model(spark: SparkSession, data_dir: str) -> line_quality.LineModel:
    """Fit the line quality model on the labelled documents in ``data_dir``, holding out a fifth of them."""
    train_labels_df = read_table(spark, data_dir, "labels").where(~_is_holdout())
    return line_quality.LineModel.fit(
        read_table(spark, data_dir, "documents"), train_labels_df
    )


def fit_span_model(spark: SparkSession) -> personal_data.SpanModel:
    return personal_data.SpanModel.fit(generate_synthetic_examples(spark))


def build_token_chunks(documents: DataFrame) -> DataFrame:
    """Tokenize documents into chunks of at most 2,048 token ids, each with a CRC32 checksum of its ids."""
    tokenizer = DocumentTokenizer.load(
        documents.sparkSession, vocabulary_path("byte_bpe_50k.json"), end_id=0
    )
    return packing.chunk_documents(documents, tokenizer).withColumn(
        "ids_crc32", F.crc32("packed_ids")
    )


def to_hex64(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and their decoded text."""
    ranks = bpe.load_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoded_df = bpe.encode(read_table(spark, data_dir, "documents"), ranks)
    summary_cols = F.size("ids").cast("long").alias("n_tokens"), F.sha2(
        "packed_ids", 256
    ).alias("ids_sha256")
    decoded_df = bpe.decode(encoded_df.select("doc_id", *summary_cols, "ids"), ranks)
    return decoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four-word-shingle SimHash and the smallest id in its component (Hamming distance <= 4)."""
    components_df = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return components_df.withColumn("fingerprint", to_hex64(F.col("fingerprint")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by PII type, a digest of those spans, and all spans to redact."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    spans_df = personal_data.find(
        read_table(spark, data_dir, "documents"), fit_span_model(spark)
    )
    digest = F.sha2(serialize_spans(base_spans), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_base_spans, personal_data.PII_TYPES),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and n-gram log ratio, and whether it passes the quality filter."""
    documents = read_table(spark, data_dir, "documents")
    return quality_rules.evaluate_quality(
        documents, fit_ngram_ratios(spark, documents, data_dir)
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality based on its line labels, and whether its own label was held out of training."""
    scored_df = line_quality.classify(
        read_table(spark, data_dir, "documents"), fit_line_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into sequences of at most 2,048 tokens and return each chunk's position."""
    return packing.pack(
        build_token_chunks(read_table(spark, data_dir, "documents")).drop("packed_ids")
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, then read back each document's position, length and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    tokenizer = DocumentTokenizer.load(
        spark, vocabulary_path("word_bpe_49k.json"), end_id=1
    )
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), tokenizer, output_dir
    )
    return (
        token_files.read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("packed_ids"))
        .drop("packed_ids")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    extracted_df = wrappers.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0
