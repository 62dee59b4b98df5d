"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except
the last preserve the input columns. Null text is treated as empty throughout, null and duplicate ids are
handled as documented by each operator, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from larder.llm.exact_dedup import drop_exact_duplicates
from larder.llm.jaccard_join import drop_near_duplicates
from larder.llm.packing import assemble_sequences, pack_documents
from larder.llm.queries import END_ID, PACKING_VOCABULARY, read_table
from larder.llm.substring_dedup import deduplicate_passages
from larder.llm.tokenizing import get_vocabulary_path
from larder.llm.toxicity import drop_toxic, fit_toxicity
from larder.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as likely toxic based on their nearest neighbours in the `labels` table."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest `doc_id`."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at 80% Jaccard similarity of word 5-grams and keep the smallest `doc_id` per cluster."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, dropping documents this empties."""
    deduplicated = deduplicate_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of 2048 `input_ids`, with the `doc_ids` and `offsets` of its segments."""
    return assemble_sequences(
        pack_documents(docs, get_vocabulary_path(PACKING_VOCABULARY), END_ID),
        pad_id=END_ID,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the `documents` table, materializing each result as Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
