"""Queries that run each corpus operator on a full table in a data directory, with production settings."""

from itertools import pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from larder.llm.exact_dedup import find_exact_duplicates
from larder.llm.jaccard_join import jaccard_join
from larder.llm.lm_scoring import fit_language_model, score_texts
from larder.llm.packing import pack_documents
from larder.llm.piece_codec import encode_nbest
from larder.llm.repetition import COUNT_COLUMNS, SHARE_LIMITS, apply_repetition_rules
from larder.llm.substring_dedup import remove_duplicate_substrings
from larder.llm.tokenizing import unpack_ids, get_vocabulary_path
from larder.llm.toxicity import fit_toxicity, score_toxicity
from larder.llm.warc import read_warc, write_warc
from larder.storage.scratch import create_scratch_folder

PACKING_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `num_folds` deterministic folds. Null ids match no fold."""
    return (F.crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def report_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document substring deduplication stats (50-byte minimum) and a hash of the remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def report_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document chunk's position in the packed 2048-token sequences, with a checksum of its ids."""

    @arrow_udf("long")
    def checksum(packed_ids: pa.Array, lengths: pa.Array) -> pa.Array:
        ids, offsets = unpack_ids(packed_ids, lengths)
        return pa.array(
            [crc32(ids[start:end].astype("<u4")) for start, end in pairwise(offsets)]
        )

    packed_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(PACKING_VOCABULARY),
        END_ID,
    )
    ids_crc32 = checksum("ids", "length").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "start", "length", ids_crc32, "doc_tokens", "sequence_id", "offset"
    )


def report_repetition_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    checked_df = apply_repetition_rules(read_table(spark, data_dir, "documents"))
    return checked_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "broken_rules", *SHARE_LIMITS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and retained row of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's cluster and match count at a Jaccard threshold of 0.8 on word 5-grams."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("row_key")


def report_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document log10 probabilities under a model trained on six of seven folds and its unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def report_best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's top three SentencePiece segmentations, with a round-trip check for each."""
    return encode_nbest(
        read_table(spark, data_dir, "documents"),
        get_vocabulary_path(PIECE_MODEL),
        n_best=3,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and report each page's record metadata."""
    warc_dir = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def report_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability and evidence, training on labels from four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model, carry=["doc_id", held_out.alias("held_out")])
