"""Repetition quality filters based on the fraction of a text covered by duplicate word n-grams and lines.

Metrics are computed independently on each full text, so the job runs in a single pass with no shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, when

from larder.llm.arrays import (
    GOLDEN,
    binary_to_ragged,
    segment_sums,
    lists_to_ragged,
    mix64,
    sizes_to_offsets,
    parent_indices,
)
from larder.llm.texts import map_texts, dictionary_encode, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
TOP_NGRAM_SIZES = (2, 3, 4)
COVERAGE_NGRAM_SIZES = (5, 6, 7, 8, 9, 10)

# Maximum allowed fraction for each metric (Rae et al., "Scaling Language Models", 2021, table A1).
SHARE_LIMITS = {
    "dup_line_share": 0.30,
    "dup_line_char_share": 0.20,
    "top_2gram_share": 0.20,
    "top_3gram_share": 0.18,
    "top_4gram_share": 0.16,
    "dup_5gram_share": 0.15,
    "dup_6gram_share": 0.14,
    "dup_7gram_share": 0.13,
    "dup_8gram_share": 0.12,
    "dup_9gram_share": 0.11,
    "dup_10gram_share": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds: at least `min_words` words, at most `max_repeat_percent` repeated, and `share_limits`.

    A header repeated as a footer is harmless but can be a large fraction of a short text. Texts with 1 to
    `forgiven_lines` duplicate lines and at most `forgiven_words` repeated words are thus exempt from `dup_` limits.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    forgiven_lines: int = 2
    forgiven_words: int = 60
    share_limits: Mapping[str, float] = field(default_factory=SHARE_LIMITS.copy)


def apply_repetition_rules(
    docs: DataFrame,
    rules: RepetitionRules = RepetitionRules(),
    passthrough_cols: Sequence[str | Column] = ("doc_id",),
) -> DataFrame:
    """Run `compute_repetition_metrics` and add pass/fail columns to each row.

    `base_failed` is true if the text fails the word count checks, as null and empty texts do.
    `broken_rules` lists the metrics strictly above their limit. `kept` is true if neither reports a failure.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    is_exempt = col("n_dup_lines").between(1, rules.forgiven_lines) & (
        col("n_repeat_words") <= rules.forgiven_words
    )
    violations = [
        when((col(name) > limit) & ~(is_exempt & name.startswith("dup_")), name)
        for name, limit in rules.share_limits.items()
    ]
    return (
        compute_repetition_metrics(docs, passthrough_cols)
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn(
            "broken_rules", array_compact(array(*violations).cast("array<string>"))
        )
        .withColumn("kept", expr("NOT base_failed AND size(broken_rules) = 0"))
    )


def compute_repetition_metrics(
    docs: DataFrame, passthrough_cols: Sequence[str | Column] = ("doc_id",)
) -> DataFrame:
    """Return `passthrough_cols` and these metrics for every row, including duplicates. Null or empty texts score 0.

    - `n_words`, `word_chars`: number of words (split on ASCII whitespace) and their total code points.
    - `n_symbols`: number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line. `dup_line_share` and
      `dup_line_char_share` are their fraction of all non-blank lines, by line and by character count.
    - `n_repeat_words`: words covered by any 8-word window that occurs at least twice.
    - `dup_<n>gram_share`: fraction of word characters covered by any n-gram that occurs at least twice.
    - `top_<n>gram_share`: largest fraction of word characters covered by a single repeated n-gram.
    """
    ddl_fields = [f"{name} long" for name in COUNT_COLUMNS] + [
        f"{name} double" for name in SHARE_LIMITS
    ]
    return map_texts(docs, _compute_metrics, ", ".join(ddl_fields), passthrough_cols)


def _compute_metrics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = binary_to_ragged(texts)
    symbol_indices = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    metrics = {
        "n_symbols": np.diff(np.searchsorted(symbol_indices, offsets)),
        **_compute_word_metrics(texts),
        **_compute_line_metrics(texts),
    }
    return [metrics[name] for name in (*COUNT_COLUMNS, *SHARE_LIMITS)]


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    text_indices = parent_indices(offsets)
    char_offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    metrics = {
        "n_words": np.diff(offsets),
        "word_chars": np.diff(char_offsets[offsets]),
    }

    for n, starts, ngram_ids in _find_repeated_ngrams(
        dictionary_encode(words)[1], text_indices
    ):
        covered_chars = np.zeros(len(texts), np.int64)
        if n in TOP_NGRAM_SIZES:
            order = np.argsort(ngram_ids, kind="stable")
            starts = starts[order]
            ngram_ids = ngram_ids[order]
            ends = _non_overlapping_ends(
                starts, n, same_group=ngram_ids[1:] == ngram_ids[:-1]
            )
            chars_by_ngram = np.bincount(
                ngram_ids, char_offsets[ends] - char_offsets[starts]
            ).astype(np.int64)
            np.maximum.at(
                covered_chars, text_indices[starts], chars_by_ngram[ngram_ids]
            )
            metrics[f"top_{n}gram_share"] = _safe_ratio(
                covered_chars, metrics["word_chars"]
            )
        else:
            ends = _non_overlapping_ends(starts, n, same_group=True)
            np.add.at(
                covered_chars,
                text_indices[starts],
                char_offsets[ends] - char_offsets[starts],
            )
            metrics[f"dup_{n}gram_share"] = _safe_ratio(
                covered_chars, metrics["word_chars"]
            )
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = np.bincount(
                text_indices[starts], ends - starts, len(texts)
            ).astype(np.int64)
    return metrics


def _find_repeated_ngrams(
    word_ids: np.ndarray, text_indices: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (n, start positions, n-gram ids) for the n-grams repeated within a text, starting at n = 2.

    Each n-gram's rolling hash extends the hash of its first n - 1 words. An n-gram can only repeat if its
    prefix does, so the candidate set shrinks quickly as n grows.
    """
    word_hashes = mix64(text_indices << 32 | word_ids)
    starts = np.arange(len(word_ids))
    hashes = word_hashes
    padded_text_indices = np.append(text_indices, -1)
    for n in range(2, max(COVERAGE_NGRAM_SIZES) + 1):
        in_bounds = padded_text_indices[starts + n - 1] == text_indices[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * GOLDEN + word_hashes[starts + n - 1]
        _, ngram_ids, counts = np.unique(
            hashes, return_inverse=True, return_counts=True
        )
        is_repeated = counts[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, ngram_ids[is_repeated]


def _non_overlapping_ends(
    starts: np.ndarray, n: int, same_group: np.ndarray | bool
) -> np.ndarray:
    """Return n-gram end positions, clipped to the next start in the same group to avoid double-counting words."""
    ends = starts + n
    np.minimum(ends[:-1], starts[1:], out=ends[:-1], where=same_group)
    return ends


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, offsets = lists_to_ragged(pc.split_pattern(texts, "\n"))
    non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    line_lengths = pc.utf8_length(lines).to_numpy() * non_blank
    is_dup = non_blank.copy()
    is_dup[
        np.unique(
            parent_indices(offsets) << 32 | dictionary_encode(lines)[1],
            return_index=True,
        )[1]
    ] = False
    dup_counts = segment_sums(is_dup, offsets)
    return {
        "n_dup_lines": dup_counts,
        "dup_line_share": _safe_ratio(dup_counts, segment_sums(non_blank, offsets)),
        "dup_line_char_share": _safe_ratio(
            segment_sums(line_lengths * is_dup, offsets),
            segment_sums(line_lengths, offsets),
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
