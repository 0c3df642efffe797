"""Tests for quality rules: counts against a Python reference, thresholds and the query plan."""

import random
from collections import Counter

from cinetally.llm import queries
from cinetally.llm.corpus import read_documents
from cinetally.llm.quality_rules import Rule, evaluate_quality_rules, passes_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_edge_case_docs,
    assign_doc_ids,
    make_docs,
    generate_text,
    read_column,
    split_words,
    write_corpus,
)
from tests.support import assert_rows, get_physical_plan


def expected_quality_counts(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens),
    )


def test_counts_match_python_reference(spark, small_dir, tmp_path):
    long_text = f"{generate_text(1, 60_000)}\n<&> {generate_text(1, 30)}"
    corpus_texts = read_column(small_dir, "documents", "text").values()
    texts = assign_doc_ids(
        [*EDGE_CASE_TEXTS, long_text, "a b c d e a b c d E", "x " * 6, *corpus_texts]
    )
    result_df = queries.quality_rule_results(spark, write_corpus(tmp_path, texts))
    expected = [
        (doc_id, *expected_quality_counts(text), False)
        for doc_id, text in texts.items()
    ]
    assert_rows(
        result_df.selectExpr(*result_df.columns[:7], "kept AND base_failed"), expected
    )


def test_ngram_hash_collisions_are_resolved_by_comparing_words(spark):
    rng = random.Random(3)
    random_texts = (
        " ".join(rng.choices(["a", "b", "ab"], k=count)) for count in range(120)
    )
    texts = assign_doc_ids(
        ["a b X c d a b Y c d", "a b X c d a b Y c d a b X c d", *random_texts]
    )
    result_df = evaluate_quality_rules(make_docs(spark, texts)).select(
        "doc_id", "n_repeat_words"
    )
    assert_rows(
        result_df,
        [(doc_id, expected_quality_counts(text)[4]) for doc_id, text in texts.items()],
    )


def test_each_rule_passes_at_threshold_and_fails_beyond(spark):
    def unique_words(count, template="w{:03}", separator=" "):
        return separator.join(template.format(number) for number in range(count))

    # Synthetic texts that are deliberately low quality.
    phrase = "the aa bb cc dd"
    cases = [
        (unique_words(10), []),
        (unique_words(9), ["too_short"]),
        (f"{phrase} {unique_words(40)} {phrase}", []),
        (f"{phrase} {unique_words(39)} {phrase}", ["repeated_phrases"]),
        (unique_words(10, "{:015}"), []),
        (unique_words(10, "{:015}") + "x", ["word_length"]),
        (unique_words(10, "{:02}"), []),
        (unique_words(10, "{:02}")[1:], ["word_length"]),
        (unique_words(10) + "#|", []),
        (unique_words(10) + "#|$", ["symbols"]),
        (unique_words(6) + " ÄBCD EFGH IJKL MNOP", []),
        (unique_words(6) + " ÄBCD EFGH IJKL MNOPQ", ["capitals"]),
        (unique_words(49), []),
        (unique_words(49) + " Für", []),
        (unique_words(50), ["few_stop_words"]),
        (unique_words(10) + "\nsame" * 3, []),
        (unique_words(10) + "\nsame" * 4, ["repeated_lines"]),
        (unique_words(18, "- the word{}", "\n") + "\nplain\nlines", []),
        (unique_words(19, "- the word{}", "\n") + "\nplain\nlines", ["bullet_lines"]),
        (f"of the {unique_words(50)}...\nend", []),
        (f"of the {unique_words(50)}...\nmore…\nend", ["unfinished_lines"]),
    ]
    docs = make_docs(spark, dict(enumerate(text for text, _ in cases)))
    expected = [
        (doc_id, failed, not failed) for doc_id, (_, failed) in enumerate(cases)
    ]
    assert_rows(
        evaluate_quality_rules(docs).select("doc_id", "failed_rules", "kept"), expected
    )


def test_custom_rules_apply_to_every_row(spark):
    docs = make_edge_case_docs(spark, {1: "one two", 2: "one", 3: None})
    rules = [Rule("lonely", "n_words", at_least=2)]
    expected = [(1, True), (1, True), (2, False), (3, False), (None, True)]
    assert_rows(evaluate_quality_rules(docs, rules).select("doc_id", "kept"), expected)
    assert_rows(docs.select("doc_id", passes_rules("text", rules)), expected)


def test_rules_agree_with_labels(spark, sample_dir):
    passed_by_id = dict(
        queries.quality_rule_results(spark, sample_dir)
        .select("doc_id", "kept")
        .collect()
    )
    labels = read_column(sample_dir, "labels", "quality")
    confusion_matrix = Counter(
        (label, passed_by_id[doc_id]) for doc_id, label in labels.items()
    )
    assert confusion_matrix[1, True] > 20 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 3 * confusion_matrix[0, True]


def test_plan_tokenizes_once_without_shuffle_or_python_udf(spark, small_dir):
    docs = read_documents(spark, small_dir)
    for df in (
        evaluate_quality_rules(docs).filter("kept"),
        docs.select(passes_rules("text").alias("ok")),
    ):
        plan = get_physical_plan(df)
        assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
        assert plan.count("split(") == 1
