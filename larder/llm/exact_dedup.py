"""Exact deduplication with content-defined chunking, using only built-in DataFrame functions.

Texts are split into chunks at content-defined boundaries. Each distinct chunk gets an identifier that
is verified against the chunk's text, and a document's recipe is its ordered list of identifiers.
Equal recipes therefore guarantee equal texts. Only distinct chunks are shuffled, and only once;
documents are compared by their recipes, which are about 50 times smaller.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    sha2,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from larder.llm.rows import (
    materialize_lookup,
    filter_kept_rows,
    row_key,
    materialize_text_lookup,
)
from larder.llm.texts import text_or_empty
from larder.operators.joins import prepare_lookup
from larder.storage.scratch import materialize

# Matches a sentence or line of at most 256 characters, or an empty text.
SENTENCE_PATTERN = r"(?s)[^.\n]{0,255}.|\A\z"
MAX_CHUNK_SENTENCES = 256


def find_exact_duplicates(
    docs: DataFrame, chunk_sentences: int = 16, digest_bits: int = 64
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `row_key` for each row of `docs`.

    Rows with identical texts form a group; null text is treated as empty. Exactly one row per group is
    `kept`: the one with the largest `doc_id`. Null ids sort lowest, and a duplicated row is kept once.
    Other columns are ignored, and empty input returns no rows.

    `chunk_sentences` is the mean chunk length and `digest_bits` is the width of chunk digests. They affect
    performance only, not the result.
    """
    recipes = materialize(build_chunk_recipes(docs, chunk_sentences, digest_bits))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")
    )
    return (
        recipes.join(prepare_lookup(groups), "recipe")
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AND copy = 1 AS kept",
            "text_sha256",
            "row_key",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as `kept`, with all columns unchanged."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


def build_chunk_recipes(
    docs: DataFrame, chunk_sentences: int = 16, digest_bits: int = 64
) -> DataFrame:
    """Return the `recipe` and row count (`copies`) of each distinct (`doc_id`, text).

    A chunk identifier consists of the chunk's digest and a variant number that resolves digest collisions.
    """
    chunks = split_content_defined_chunks(docs, chunk_sentences).withColumn(
        "digest", _chunk_digest(digest_bits)
    )
    chunks_with_variants = chunks.join(
        _find_digest_collisions(chunks), ["digest", "chunk"], "left"
    )
    entries = array_sort(
        collect_set(expr("struct(position, digest, coalesce(variant, 0) AS variant)"))
    )
    return chunks_with_variants.groupBy("row_key", "doc_id", "text_sha256").agg(
        flatten(
            transform(entries, lambda entry: array(entry["digest"], entry["variant"]))
        ).alias("recipe"),
        count_if(col("position") == 0).alias("copies"),
    )


def split_content_defined_chunks(
    docs: DataFrame, chunk_sentences: int = 16
) -> DataFrame:
    """Split texts into (`position`, `chunk`) rows after each sentence whose hash is divisible by `chunk_sentences`."""
    key_columns = ["row_key", "doc_id", "text_sha256"]
    sentences = docs.select(
        row_key(),
        "doc_id",
        sha2(text_or_empty(), 256).alias("text_sha256"),
        regexp_extract_all(text_or_empty(), lit(SENTENCE_PATTERN), 0).alias(
            "sentences"
        ),
    )
    ends_expr = f"""filter(sequence(1, size(sentences)), nth ->
        nth = size(sentences) OR nth % {MAX_CHUNK_SENTENCES} = 0 OR xxhash64(sentences[nth - 1]) % {chunk_sentences} = 0
    )"""
    chunks_expr = """zip_with(slice(array_prepend(ends, 0), 1, size(ends)), ends,
        (before, last) -> array_join(slice(sentences, before + 1, last - before), '')
    )"""
    return sentences.selectExpr("*", f"{ends_expr} AS ends").selectExpr(
        *key_columns, f"posexplode({chunks_expr}) AS (position, chunk)"
    )


def _chunk_digest(bits: int) -> Column:
    return shiftrightunsigned(xxhash64("chunk"), 64 - bits)


def _find_digest_collisions(chunks: DataFrame) -> DataFrame:
    """Return `digest`, `chunk` and `variant` for distinct chunks whose digests collide."""
    chunk_texts = chunks.select("digest", "chunk")
    colliding_digests = materialize_lookup(
        chunk_texts.distinct().groupBy("digest").count().filter("count > 1")
    )
    colliding_chunks = chunk_texts.join(
        colliding_digests, "digest", "left_semi"
    ).distinct()
    variants = colliding_chunks.selectExpr(
        "*", "row_number() OVER (PARTITION BY digest ORDER BY chunk) AS variant"
    )
    return materialize_text_lookup(variants, octet_length("chunk"))
