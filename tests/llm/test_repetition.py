import re
from collections import defaultdict

from larder.llm.repetition import (
    COUNT_COLUMNS,
    SHARE_LIMITS,
    TOP_NGRAM_SIZES,
    RepetitionRules,
    apply_repetition_rules,
    compute_repetition_metrics,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    rows_equal,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "dup_line_share": (len(lines) - len(set(lines))) / max(len(lines), 1),
        "dup_line_char_share": (len("".join(lines)) - len("".join(set(lines))))
        / max(len("".join(lines)), 1),
    }

    def compute_char_fraction(positions):
        return sum(len(words[position]) for position in positions) / max(
            metrics["word_chars"], 1
        )

    for n in range(2, 11):
        ngram_starts = defaultdict(list)
        for start in range(len(words) - n + 1):
            ngram_starts[tuple(words[start : start + n])].append(start)
        covered_positions = [
            {start + offset for start in starts for offset in range(n)}
            for starts in ngram_starts.values()
            if len(starts) > 1
        ]
        if n in TOP_NGRAM_SIZES:
            metrics[f"top_{n}gram_share"] = max(
                map(compute_char_fraction, covered_positions), default=0.0
            )
        else:
            metrics[f"dup_{n}gram_share"] = compute_char_fraction(
                set().union(*covered_positions)
            )
        if n == 8:
            metrics["n_repeat_words"] = len(set().union(*covered_positions))
    return [metrics[name] for name in (*COUNT_COLUMNS, *SHARE_LIMITS)]


def test_metrics_match_brute_force(spark):
    rows = [
        (index, generate_text(index, 5 * index, vocabulary=1 + index % 4))
        for index in range(60)
    ]
    rows += [
        *make_edge_case_rows(),
        (70, "a b\n\n \n \na b\r\na b\n#<|>#"),
        (71, "go " * 9),
        (72, "go " * 8),
    ]
    expected = [(doc_id, *brute_force_metrics(text or "")) for doc_id, text in rows]
    assert rows_equal(
        compute_repetition_metrics(create_documents_df(spark, rows)).collect(), expected
    )


def test_reports_violated_rules(spark):
    slogan = " buy the best cheap pills"
    spam_text = "".join(f"{generate_text(seed, 8)}{slogan} " for seed in range(9))
    rows = [
        (1, generate_text(1, 200)),
        (2, generate_text(2, 19)),
        (3, None),
        (4, spam_text),
    ]
    results = {
        row.doc_id: row
        for row in apply_repetition_rules(create_documents_df(spark, rows)).collect()
    }
    assert [
        (results[doc_id].base_failed, results[doc_id].kept) for doc_id in (1, 2, 3, 4)
    ] == [
        (False, True),
        (True, False),
        (True, False),
        (False, False),
    ]
    assert (
        "dup_5gram_share" in results[4].broken_rules
        and "dup_6gram_share" not in results[4].broken_rules
    )


def test_header_repeated_as_footer_is_allowed_by_default(spark):
    header = "the weekly letter of the made up gardening club"
    docs_df = create_documents_df(
        spark, [(1, f"{header}\n{generate_text(1, 60)}\n{header}")]
    )
    assert apply_repetition_rules(docs_df).first().kept
    assert (
        "dup_9gram_share"
        in apply_repetition_rules(docs_df, RepetitionRules(forgiven_lines=0))
        .first()
        .broken_rules
    )


def test_fraction_equal_to_threshold_passes(spark):
    rules = RepetitionRules(
        min_words=1, forgiven_lines=0, share_limits={"dup_line_share": 0.25}
    )
    result_df = apply_repetition_rules(
        create_documents_df(spark, [(1, "a\nb\nc\na"), (2, "a\nb\na")]), rules
    )
    assert rows_equal(
        result_df.select("doc_id", "kept").collect(), [(1, True), (2, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert apply_repetition_rules(create_documents_df(spark, [])).collect() == []
