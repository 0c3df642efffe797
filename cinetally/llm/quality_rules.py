"""Heuristic quality filter that compiles threshold rules into one pass of built-in expressions.

It uses no shuffles, Python UDFs or actions, so it also works on streaming DataFrames.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cinetally.llm.corpus import WORD, texts, words

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    a an and are as at be by for from have in is it not of on or that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
""".split()


class Rule(NamedTuple):
    """Inclusive bounds on `count`, expressed as percentages of `per` when it is set.

    Both are field names from `text_counts`. Texts with fewer than `from_words` words are exempt.
    """

    name: str
    count: str
    per: str | None = None
    at_least: int | None = None
    at_most: int | None = None
    from_words: int = 0


BASE_RULES = (
    Rule("too_short", "n_words", at_least=10),
    Rule("repeated_phrases", "n_repeat_words", "n_words", at_most=20),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", at_least=200, at_most=1500),
    Rule("symbols", "n_symbols", "n_words", at_most=20),
    Rule("capitals", "n_capitals", "word_chars", at_most=40),
    Rule("few_stop_words", "n_stop_words", "n_words", at_least=2, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", at_most=50),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", at_most=90, from_words=50),
    Rule("unfinished_lines", "n_ellipsis_lines", "n_lines", at_most=50, from_words=50),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's `doc_id`, `text_counts` fields, `failed_rules` names and `kept` flag.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. Null or blank
    text has zero counts. Bounds are inclusive, and a ratio of 0/0 passes.
    """
    counts = texts(docs).select(
        "doc_id", inline(array(text_counts("text", stop_words)))
    )
    results = counts.withColumn("failed_rules", _failed_rules(counts, rules))
    return results.withColumn("kept", size("failed_rules") == 0)


def passes_rules(
    text: Column | str,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Return a filter predicate equivalent to the `kept` column of `evaluate_quality_rules`."""
    counts_expr = text_counts(coalesce(text, lit("")), stop_words)
    return _let(counts_expr, lambda counts: size(_failed_rules(counts, rules)) == 0)


def text_counts(text: Column | str, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Return a struct of all counts that rules can reference. Lines without a word are not counted."""
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def build_counts(parsed: Column) -> Column:
        tokens, lines = parsed["words"], parsed["lines"]
        fields = {
            "n_words": size(tokens),
            "word_chars": length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(tokens),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(tokens, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        struct(words(text).alias("words"), non_blank_lines.alias("lines")), build_counts
    )


def _failed_rules(counts: Column | DataFrame, rules: Sequence[Rule]) -> Column:
    """Return the names of the violated rules. Ratios are compared using integer arithmetic."""
    names = []
    for rule in rules:
        count = counts[rule.count]
        value, denominator = (100 * count, counts[rule.per]) if rule.per else (count, 1)
        violated = lit(False)
        if rule.at_least is not None:
            violated |= value < rule.at_least * denominator
        if rule.at_most is not None:
            violated |= value > rule.at_most * denominator
        names.append(when(violated & (counts["n_words"] >= rule.from_words), rule.name))
    return array_compact(array(*names).cast("array<string>"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if it is reused or used in a loop."""
    return transform(array(value), body)[0]


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by sliding windows (n-grams) that occur more than once.

    Hashes identify candidate windows, and only those are compared as strings. Both steps sort, so
    the worst case is O(n log n) for n words. Texts with no candidates skip sorting.
    """

    def build_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**32 - 1).cast("int")
        window = concat_ws(
            " ", *(get(tokens, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = transform(
            hashes, lambda value, i: shiftleft(value, 32).bitwiseOR(i)
        )
        candidates = _filter_duplicate_keys(
            indexed_hashes, lambda entry: shiftright(entry, 32)
        )
        duplicates = _filter_duplicate_keys(
            transform(candidates, build_window), lambda entry: entry["window"]
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            _let(sort_array(duplicates["start"]), count_covered_words)
        )

    return _let(_window_hashes(tokens), count_from_hashes)


def _window_hashes(tokens: Column) -> Column:
    """Hash the first two and last two words of each window."""

    def combine_bigram_hashes(bigram_hashes: Column) -> Column:
        return _zip_with_offset(
            bigram_hashes,
            REPEAT_WINDOW - 2,
            lambda first, last: first.bitwiseXOR(shiftleft(last, 1)),
        )

    return _let(
        _zip_with_offset(tokens, 1, lambda word, next_word: xxhash64(word, next_word)),
        combine_bigram_hashes,
    )


def _zip_with_offset(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each item with the one `offset` positions later, stopping at the end of the array."""
    count = greatest(size(items) - offset, lit(0))
    return zip_with(
        F.slice(items, 1, count), F.slice(items, 1 + offset, count), combine
    )


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose `key` occurs more than once. Entries must sort by `key` first."""

    def filter_sorted(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, i + offset)) for offset in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_duplicate)

    return _let(sort_array(entries), filter_sorted)


def _is_bullet(line: Column) -> Column:
    return substring(ltrim(line), 1, 1).isin("-", "*", "•")


def _ends_with_ellipsis(line: Column) -> Column:
    return rtrim(line).endswith("...") | rtrim(line).endswith("…")
