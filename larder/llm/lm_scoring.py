"""Train a maximum-entropy language model (see `maxent`) on a corpus and score documents with it.

Word counts for the full training corpus stay in a DataFrame. Only a bounded vocabulary of the most frequent
short words is broadcast with the model; counts for out-of-vocabulary (OOV) words come from a shuffle join.
"""

from dataclasses import dataclass
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    spark_partition_id,
    xxhash64,
)

from larder.llm.arrays import (
    ragged_to_binary,
    ragged_to_lists,
    binary_to_ragged,
    segment_sums,
    sizes_to_offsets,
)
from larder.llm.maxent import END_TOKEN, FEATURE_TEMPLATES, MaxentModel, Vocabulary
from larder.llm.texts import (
    broadcast_model,
    map_texts,
    split_words,
    iter_text_batches,
    text_or_empty,
)
from larder.llm.word_list import MAX_WORD_BYTES, Tokens
from larder.storage.scratch import materialize

COUNTING_BATCH_BYTES = 32 << 20
# Each task emits a full gradient, so it needs enough tokens to amortize that cost.
TOKENS_PER_TASK = 2_500_000
# Gradients are split into GRADIENT_SHARDS shards, and each aggregation merges at most FAN_IN partial sums.
GRADIENT_SHARDS = 64
FAN_IN = 256


@dataclass(frozen=True)
class LanguageModel:
    """A maximum-entropy model with the (`word`, `count`) table of all `distinct` words among its `train_tokens`."""

    maxent: MaxentModel
    counts: DataFrame
    train_tokens: int
    distinct: int


def fit_language_model(
    docs: DataFrame,
    max_listed: int = 1 << 18,
    hash_bits: int = 13,
    steps: int = 4,
    prior: float = 2.0,
) -> LanguageModel:
    """Train on all texts in `docs` for one epoch of `steps` synchronous gradient steps.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended. Null texts are treated
    as empty, and duplicate rows count every time. Each step uses a disjoint mini-batch of the texts.
    Up to rounding, the model is independent of input partitioning. It has at most `max_listed` vocabulary
    words and `2 ** hash_bits` rows per feature. Empty input produces a model with an empty vocabulary.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens have at most sqrt(2 N) distinct word counts.
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    n_tokens = sum(count * n_words for count, n_words in histogram)
    n_distinct = sum(n_words for _, n_words in histogram)

    cutoff_index = np.searchsorted(
        sizes_to_offsets([n_words for _, n_words in histogram])[1:], max_listed, "left"
    )
    is_frequent = col("count") > (
        histogram[cutoff_index][0] if cutoff_index < len(histogram) else 0
    )
    vocab_counts = counts.filter(
        is_frequent & (octet_length("word") <= MAX_WORD_BYTES)
        | (col("word") == END_TOKEN)
    )
    maxent = MaxentModel.untrained(
        Vocabulary.of(vocab_counts.toArrow(), n_tokens + n_distinct + 1), hash_bits
    )

    n_tasks = ceil(n_tokens / steps / TOKENS_PER_TASK)
    for step in range(steps if n_tokens else 0):
        mini_batch = texts.filter(pmod(xxhash64("text"), lit(steps)) == step).coalesce(
            n_tasks
        )
        # A history's features are highly correlated, so divide the learning rate among them.
        maxent = maxent.stepped(
            *_aggregate_gradient_terms(mini_batch, maxent, n_tasks),
            rate=1.5 / len(FEATURE_TEMPLATES),
            prior=prior,
        )
    return LanguageModel(maxent, counts, n_tokens, n_distinct)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row of `docs`, returning `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    `score` is the log10 probability of the whole text under the model, and `base_score` under the add-one unigram
    model. Both treat all words unseen in training as a single unknown token. `n_known` counts the tokens seen in
    training. A null or empty text consists of just the end token. Null and duplicate ids pass through, other
    columns are ignored, and empty input returns no rows.
    """
    get_model = broadcast_model(docs.sparkSession, model.maxent)

    def score_batch(texts):
        maxent = get_model()
        words = Tokens.of(texts)
        token_ids = maxent.vocabulary.words.places(words)
        offsets = words.offsets
        counts = maxent.vocabulary.counts[token_ids]
        oov_words = ragged_to_lists(
            words.strings(counts == 0),
            sizes_to_offsets(segment_sums(counts == 0, offsets)),
        )
        token_metrics = (
            counts > 0,
            np.log10(counts + 1),
            maxent.gains(token_ids, offsets),
        )
        sums = (segment_sums(values, offsets) for values in token_metrics)
        return np.diff(offsets), *sums, oov_words

    schema = "n_tokens long, n_listed long, listed_mass double, gain double, unlisted array<string>"
    scored = map_texts(docs, score_batch, schema)
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    oov_stats = (
        scored.select("row", explode("unlisted").alias("word"))
        .join(model.counts.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), expr("sum(log10(count + 1)) AS rare_mass"))
    )
    log_total_mass = log10(model.train_tokens + model.distinct + 1)
    return (
        scored.join(oov_stats, "row", "left")
        .withColumn("n_known", expr("n_listed + coalesce(n_rare, 0)"))
        .withColumn(
            "base_score",
            expr("listed_mass + coalesce(rare_mass, 0)")
            - col("n_tokens") * log_total_mass,
        )
        .withColumn("score", expr("base_score + gain"))
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            "base_score",
            "score",
            "pow(10, -score / n_tokens) AS perplexity",
        )
    )


def _count_tokens(batches):
    for batch in iter_text_batches(batches, COUNTING_BATCH_BYTES):
        words = [
            split_words(pc.ascii_lower(chunk["text"]))[0]
            for chunk in iter_text_batches([batch])
        ]
        counts = pc.value_counts(
            pa.chunked_array([*words, pa.repeat(END_TOKEN, len(batch))])
        )
        yield pa.record_batch(counts.flatten(), names=["word", "count"])


def _aggregate_gradient_terms(
    texts: DataFrame, maxent: MaxentModel, n_tasks: int
) -> np.ndarray:
    """Sum `MaxentModel.gradient_terms` over all texts using a shuffle-based tree aggregation."""
    get_model = broadcast_model(texts.sparkSession, maxent)
    shape = (2, *maxent.weights.shape)
    schema = "shard long, sums binary"

    def compute_partition_terms(batches):
        tokenized = (Tokens.of(batch["text"]) for batch in iter_text_batches(batches))
        sums = get_model().gradient_terms(
            (get_model().vocabulary.words.places(words), words.offsets)
            for words in tokenized
        )
        shards = ragged_to_binary(
            sums.ravel(),
            np.arange(GRADIENT_SHARDS + 1) * (sums.size // GRADIENT_SHARDS),
        )
        yield pa.record_batch(
            [np.arange(GRADIENT_SHARDS), shards], names=["shard", "sums"]
        )

    def sum_shards(shards):
        total = (
            binary_to_ragged(shards["sums"], np.float32)[0]
            .reshape(len(shards), -1)
            .sum(axis=0)
        )
        return shards.drop_columns("sums")[:1].append_column(
            "sums", pa.array([total.tobytes()])
        )

    sums = texts.mapInArrow(compute_partition_terms, schema).withColumn(
        "origin", spark_partition_id().cast("long")
    )
    while n_tasks > 1:
        grouped = sums.withColumn("origin", expr(f"origin DIV {FAN_IN}")).groupBy(
            "shard", "origin"
        )
        sums, n_tasks = grouped.applyInArrow(
            sum_shards, "shard long, origin long, sums binary"
        ), ceil(n_tasks / FAN_IN)
    totals = binary_to_ragged(sums.toArrow().sort_by("shard")["sums"], np.float32)[0]
    return totals.reshape(shape) if len(totals) else np.zeros(shape, np.float32)
