"""Toxicity scoring with k-nearest neighbours (k-NN) and exact TF-IDF cosine similarity.

With a full vocabulary, nearest neighbours match on topic rather than tone. The vocabulary is therefore
limited to terms associated with the toxic label, plus a neutral term that occurs once in every text. Texts with
no selected terms then lie close to the clean examples, and a single match has less influence than several.

A text's nearest neighbours (see `block_max`) cast a similarity-weighted vote. Platt scaling, fitted on
the training examples' leave-one-out votes, converts that vote to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from larder.llm.arrays import (
    ragged_to_lists,
    segment_sums,
    lists_to_ragged,
    sizes_to_offsets,
    parent_indices,
    run_offsets,
)
from larder.llm.block_max import BlockMaxIndex
from larder.llm.minhash import build_ngram_sets
from larder.llm.rows import materialize_lookup
from larder.llm.texts import (
    broadcast_model,
    map_texts,
    dictionary_encode,
    split_words,
    iter_text_batches,
    text_or_empty,
)
from larder.storage.scratch import materialize

# About half the weight of a discriminative term.
NEUTRAL_WEIGHT = 3.0
MAX_TERM_CHARS = 64
# Likelihood-ratio threshold. A term independent of the label reaches it about once in 100,000 times.
MIN_ASSOCIATION = 20.0
# Even weak associations are significant in large samples, so a term must also be this many times likelier in toxic texts.
MIN_LIFT = 10
SCORES_SCHEMA = "score double, predicted int, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"


@dataclass(frozen=True)
class TfidfVectorizer:
    """TF-IDF vectorizer over the vocabulary `terms`. The extra, last `idf` entry belongs to the neutral term."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the L2-normalized vector of each full text as a ragged array of term ids and weights."""
        num_features = len(self.idf)
        words, word_offsets = _extract_terms(texts)
        vocab_ids = pc.index_in(words, self.terms).fill_null(-1).to_numpy()
        flat_ids = (parent_indices(word_offsets) * num_features + vocab_ids)[
            vocab_ids >= 0
        ], np.arange(len(texts)) * num_features + num_features - 1
        flat_ids, counts = np.unique(np.concatenate(flat_ids), return_counts=True)
        text_ids, term_ids = np.divmod(flat_ids, num_features)
        weights = (1 + np.log(counts)) * self.idf[term_ids]
        offsets = run_offsets(text_ids)
        return (
            term_ids,
            weights / np.sqrt(segment_sums(weights**2, offsets))[text_ids],
            offsets,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """k-NN classifier holding the indexed training examples, neighbour count and Platt scaling parameters."""

    space: TfidfVectorizer
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def vote(self, example_indices: np.ndarray, similarities: np.ndarray) -> float:
        """Return the fraction of the given examples labelled toxic, weighted by cosine similarity."""
        return (
            float(np.average(self.labels[example_indices], weights=similarities))
            if len(example_indices)
            else 0.0
        )

    def judge(self, texts: pa.Array) -> tuple:
        """Score `texts` and return the `SCORES_SCHEMA` columns, searching once per distinct vector."""
        term_ids, weights, offsets = self.space.vectors(texts)
        index_by_query = {}
        results = []
        result_indices = []
        for start, end in pairwise(offsets):
            query = term_ids[start:end], weights[start:end]
            result_indices.append(
                index_by_query.setdefault(
                    (query[0].tobytes(), query[1].tobytes()), len(index_by_query)
                )
            )
            if len(results) < len(index_by_query):
                results.append(self.index.search(*query, self.neighbours))
        scores = _sigmoid(
            self.slope * np.array([self.vote(*result) for result in results])
            + self.intercept
        )
        example_indices, similarities = map(np.concatenate, zip(*results))
        fields = [
            self.doc_ids[example_indices],
            self.labels[example_indices],
            similarities,
        ]
        evidence = ragged_to_lists(
            pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "similarity"]),
            sizes_to_offsets([len(nearest) for nearest, _ in results]),
        )
        return (
            scores[result_indices],
            (scores[result_indices] >= 0.5).astype(np.int32),
            evidence.take(result_indices),
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_terms: int = 4096,
    num_neighbours: int = 25,
) -> ToxicityModel:
    """Fit a toxicity model on the documents that appear in `labels` (`doc_id`, `toxic` 0 or 1).

    The model stores at most `max_examples` documents, half per label and sampled by id hash, as vectors
    over at most `max_terms` terms. Probabilities are corrected to match the true class proportions.
    Null labels and null ids are ignored, and an id with conflicting labels is treated as toxic. An id with several
    texts, or a group of near-duplicates, yields one example. With no toxic examples, no text is predicted toxic.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    examples = materialize(_sample_examples(docs, doc_labels, max_examples // 2))
    population_counts = _count_labels(doc_labels)
    sample_counts = _count_labels(examples)
    vectorizer = _select_terms(examples, sample_counts, max_terms)

    def vectorize(texts):
        term_ids, weights, offsets = vectorizer.vectors(texts)
        return (
            ragged_to_lists(term_ids, offsets),
            ragged_to_lists(weights, offsets),
            term_ids[offsets[:-1]],
        )

    passthrough_cols = [col("doc_id").cast("long"), "toxic"]
    vectors = materialize(
        map_texts(
            examples,
            vectorize,
            "terms array<long>, weights array<double>, lead long",
            passthrough_cols,
        )
    )
    # Cluster examples into blocks by their most discriminative term to tighten the block-max bounds.
    table = vectors.toArrow().sort_by([("lead", "ascending"), ("doc_id", "ascending")])
    (term_ids, offsets), (weights, _) = (
        lists_to_ragged(table[name].combine_chunks()) for name in ("terms", "weights")
    )
    index = BlockMaxIndex(
        term_ids.to_numpy(), weights.to_numpy(), offsets, len(vectorizer.idf)
    )
    model = ToxicityModel(
        vectorizer,
        index,
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        num_neighbours,
    )
    return _calibrate_model(model, vectors, population_counts, sample_counts)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, carry: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Score each row without a shuffle, returning `carry`, `score`, `predicted` and `evidence` (its neighbours).

    The score depends only on the full text, so duplicate rows score the same. A null or empty text
    scores like any text with no vocabulary terms. Empty input returns no rows.
    """
    get_model = broadcast_model(docs.sparkSession, model)
    return map_texts(docs, lambda texts: get_model().judge(texts), SCORES_SCHEMA, carry)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows predicted to be toxic, leaving all columns unchanged."""
    get_model = broadcast_model(docs.sparkSession, model)

    @arrow_udf("int")
    def predict_toxic(texts: pa.Array) -> pa.Array:
        scored_batches = (
            get_model().judge(batch["text"])
            for batch in iter_text_batches([pa.record_batch({"text": texts})])
        )
        return pa.array(
            np.concatenate([predictions for _, predictions, _ in scored_batches])
        )

    return docs.filter(predict_toxic(text_or_empty()) == 0)


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize each text into lowercase alphanumeric terms, returned as a ragged array."""
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " ")
    )


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, max_per_label: int
) -> DataFrame:
    clean, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_label)
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", text_or_empty().alias("text")).join(
        materialize_lookup(clean.union(toxic)), "doc_id"
    )
    sampled = sampled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))

    def compute_minhash(texts):
        ngram_hashes, offsets = build_ngram_sets(texts, 5)
        return [ngram_hashes[offsets[:-1]].view(np.int64)]

    # Near-duplicates usually share a minimum n-gram hash. Deduplicate on it, or all their terms look discriminative.
    duplicate_groups = map_texts(
        sampled, compute_minhash, "family long", sampled.columns
    ).groupBy("family", "toxic")
    return duplicate_groups.agg(F.min(struct("doc_id", "text")).alias("first")).select(
        "toxic", "first.*"
    )


def _count_labels(df: DataFrame) -> np.ndarray:
    return np.array(df.selectExpr("count_if(toxic = 0)", "count_if(toxic = 1)").first())


def _select_terms(
    examples: DataFrame, sample_counts: np.ndarray, max_terms: int
) -> TfidfVectorizer:
    """Build a vectorizer from terms that have high lift in toxic examples and pass Dunning's likelihood-ratio test."""

    def count_doc_freqs(batches):
        for batch in iter_text_batches(batches, 8 << 20):
            words, offsets = _extract_terms(batch["text"])
            vocab, word_ids = dictionary_encode(words)
            doc_term_keys = np.sort(parent_indices(offsets) << 32 | word_ids)
            doc_term_keys = doc_term_keys[run_offsets(doc_term_keys)[:-1]]
            term_ids, is_toxic = (
                doc_term_keys & 0xFFFFFFFF,
                batch["toxic"].to_numpy()[doc_term_keys >> 32] == 1,
            )
            counts = [
                np.bincount(term_ids[mask], minlength=len(vocab))
                for mask in (~is_toxic, is_toxic)
            ]
            yield pa.record_batch([vocab, *counts], names=["term", "clean", "toxic"])

    doc_freqs = examples.select("toxic", "text").mapInArrow(
        count_doc_freqs, "term string, clean long, toxic long"
    )
    doc_freqs = doc_freqs.groupBy("term").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean, toxic = col("clean"), col("toxic")
    total_clean, total_toxic = (lit(int(count)) for count in sample_counts)
    association = 2 * (
        _log_likelihood(clean, toxic)
        + _log_likelihood(total_clean - clean, total_toxic - toxic)
        - _log_likelihood(total_clean, total_toxic)
    )
    is_discriminative = (toxic * total_clean > MIN_LIFT * clean * total_toxic) & (
        association >= MIN_ASSOCIATION
    )
    selected = doc_freqs.filter(is_discriminative & (length("term") <= MAX_TERM_CHARS))
    selected = selected.orderBy(association.desc(), "term").limit(max_terms).collect()
    idf = 1 + np.log(
        (1 + sample_counts.sum())
        / np.array([1 + row.clean + row.toxic for row in selected])
    )
    return TfidfVectorizer(
        pa.array([row.term for row in selected], pa.string()),
        np.append(idf, NEUTRAL_WEIGHT),
    )


def _log_likelihood(clean: Column, toxic: Column) -> Column:
    """Return the log-likelihood of two counts under their observed proportions."""
    return sum(
        when(count > 0, count * log(count / (clean + toxic))).otherwise(0.0)
        for count in (clean, toxic)
    )


def _calibrate_model(
    model: ToxicityModel,
    vectors: DataFrame,
    population_counts: np.ndarray,
    sample_counts: np.ndarray,
) -> ToxicityModel:
    """Calibrate the model with Platt scaling on the training examples' leave-one-out votes."""
    if not sample_counts.all():
        return replace(
            model,
            intercept=float(np.log((sample_counts[1] + 0.5) / (sample_counts[0] + 1))),
        )
    get_model = broadcast_model(vectors.sparkSession, model)

    def compute_leave_one_out_votes(batches):
        fitted_model = get_model()
        for batch in batches:
            votes = []
            for example in batch.to_pylist():
                query = np.array(example["terms"]), np.array(example["weights"])
                nearest, similarities = fitted_model.index.search(
                    *query, fitted_model.neighbours + 1
                )
                other_indices = np.flatnonzero(
                    fitted_model.doc_ids[nearest] != example["doc_id"]
                )[: fitted_model.neighbours]
                votes.append(
                    fitted_model.vote(
                        nearest[other_indices], similarities[other_indices]
                    )
                )
            yield batch.select(["doc_id", "toxic"]).append_column(
                "vote", pa.array(votes)
            )

    vote_table = (
        vectors.mapInArrow(
            compute_leave_one_out_votes, "doc_id long, toxic int, vote double"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.stack(
        [vote_table["vote"].to_numpy(), np.ones(len(vote_table))], axis=1
    )
    targets = np.array(
        [1 / (sample_counts[0] + 2), (sample_counts[1] + 1) / (sample_counts[1] + 2)]
    )[vote_table["toxic"].to_numpy()]
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 1e-6 * np.eye(2)
        coefs += np.linalg.solve(hessian, features.T @ (targets - probs))
    clean_weight, toxic_weight = population_counts / sample_counts
    return replace(
        model,
        slope=float(coefs[0]),
        intercept=float(coefs[1] + np.log(toxic_weight / clean_weight)),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(values / 2))
