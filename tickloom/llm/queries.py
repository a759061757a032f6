"""Queries that apply the corpus operators to the standard tables, with digests for easy comparison of results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    byte_pairs,
    chat,
    grading,
    jaccard,
    languages,
    multi_index,
    outliers,
    packing,
    repeats,
    wrappers,
)
from tickloom.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"
# Ordinal grades derived from the quality and toxicity labels, from worst to best.
TOXIC, JUNK, CLEAN = range(3)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate for the holdout set, the third of the documents excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings found in earlier documents. Return removal counts and a digest of the kept bytes."""
    deduplicated = repeats.deduplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    n_spans = F.size("spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return wrappers.extract_main_text(read_table(spark, data_dir, "pages"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, and return each piece's position and a checksum of its token ids."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(PACKING_TOKENIZER)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash their turns and the text selected by their loss masks."""
    examples = chat.format_conversations(turns)
    formatted = F.col("formatted")
    parsed = examples.select(
        "conv_id",
        chat.parse_turns(formatted).alias("turns"),
        chat.extract_loss_text(formatted, F.col("loss_spans")).alias("trained"),
        F.length(formatted).cast("long").alias("formatted_chars"),
        "expanded_tokens",
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "expanded_tokens",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade (0 = toxic, 1 = junk, 2 = clean) and whether it is likely clean."""
    documents = read_table(spark, data_dir, "documents")
    quality, toxic = F.col("quality"), F.col("toxic")
    grade = (
        F.when(toxic == 1, TOXIC)
        .when(quality == 0, JUNK)
        .when((quality == 1) & (toxic == 0), CLEAN)
    )
    train_labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", grade.alias("grade"))
    )
    model = grading.fit_ordinal_model(documents, train_labels)
    return grading.predict_grades(documents, model, min_grade=CLEAN).withColumn(
        "held_out", is_held_out()
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at a cosine similarity of 0.9, its group, and whether it is the one to keep."""
    return multi_index.find_near_duplicates(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters fitted without the holdout set."""
    documents = read_table(spark, data_dir, "documents")
    predictions = languages.predict_languages(
        documents, languages.fit_language_filters(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard similarity threshold of 0.75 over five-word shingles."""
    return jaccard.similarity_join(read_table(spark, data_dir, "documents")).groups


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    vocabulary = byte_pairs.BpeVocabulary.from_file(tokenizer_file(BYTE_PAIR_RANKS))
    encoded = byte_pairs.encode(
        read_table(spark, data_dir, "documents"), vocabulary, with_decoded=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, flagging base rule failures and outliers within its language and source."""
    return outliers.evaluate_quality(read_table(spark, data_dir, "documents"))
