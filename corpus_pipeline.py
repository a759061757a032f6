"""Convert raw documents into packed training sequences: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
their input columns. Intermediate results are materialized as Parquet in the session's shared directory, so losing an
executor requires recomputing at most part of one stage.

Documents are keyed by `doc_id`: rows with the same ID are kept or dropped together, and the first stage drops rows
with a null ID. Columns that a stage doesn't reference pass through, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import jaccard, languages, outliers, packing, repeats
from tickloom.llm.blocks import materialize
from tickloom.llm.queries import PACKING_TOKENIZER, tokenizer_file
from tickloom.operators.skew import join_lookup
from tickloom.session import get_session
from tickloom.sources.tables import read_table

# Minimum fraction of n-grams that must match the predicted language. An even mix of two languages scores just below it.
MIN_LANGUAGE_SCORE = 0.6


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters or lack a dominant known language, and fill null `lang` values.

    The language filters are fitted on the documents' own labels. If there are no labels, language filtering is skipped.
    """
    filters = languages.fit_language_filters(docs)
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    if not filters.languages:
        return docs_with_id
    predictions = materialize(languages.predict_languages(docs_with_id, filters))
    valid_docs = _exclude_rejected(
        docs_with_id, predictions.filter(F.col("score") < MIN_LANGUAGE_SCORE)
    )
    predicted_langs = predictions.groupBy("doc_id").agg(
        F.min("lang_pred").alias("lang")
    )
    imputed_docs = (
        valid_docs.filter(F.col("lang").isNull())
        .drop("lang")
        .join(predicted_langs, "doc_id")
    )
    return valid_docs.filter(F.col("lang").isNotNull()).unionByName(imputed_docs)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, too repetitive, or outliers within their language and source."""
    return _exclude_rejected(
        docs, outliers.evaluate_quality(docs).filter(~F.col("kept"))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicates, keeping the smallest ID per group. Null and blank texts are never duplicates."""
    return _exclude_rejected(
        docs,
        jaccard.similarity_join(docs).groups.filter(
            F.col("doc_id") != F.col("component_id")
        ),
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in earlier documents, update `n_chars`, and drop texts that are null or left blank."""
    deduplicated = repeats.with_deduplicated_text(docs).filter(
        F.col("text").rlike(r"\S")
    )
    return (
        deduplicated.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and return their chunks packed into 2,048-token sequences. Null text yields only EOS."""
    chunks = packing.pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_languages),
    ("quality_rules", apply_quality_rules),
    ("jaccard_join", drop_near_copies),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop documents with a rejected ID. Text is shuffled only if the IDs' measured size is too large to broadcast."""
    rejection_flags = materialize(
        rejected.select("doc_id", F.lit(True).alias("is_rejected"))
    )
    flagged_docs = join_lookup(
        docs.select("doc_id", F.struct("*").alias("row")),
        rejection_flags,
        "doc_id",
        "left",
    )
    return flagged_docs.filter(F.col("is_rejected").isNull()).select("row.*")


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    run(get_session(), data_dir).write.parquet(output_dir)
