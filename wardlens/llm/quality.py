"""Text quality filters, defined as a table of thresholds and compiled into one projection of built-in expressions.

Words are split on ASCII whitespace and lines on line feeds. A null text is treated as empty and fails the minimum
length check. Every metric is computed over the full text, in at most O(n log n) time for n words.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)


class Threshold(NamedTuple):
    """Bounds on a metric. A text with at least `from_words` words fails if `measure` is outside [`least`, `most`]."""

    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0


# Maps each ratio to its (numerator, denominator) counts. A ratio with a zero denominator never violates a threshold.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "lettered_ratio": ("n_lettered_words", "n_words"),
    "shouted_ratio": ("n_shouted_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_ratio": ("n_repeat_words", "n_words"),
    "stutter_ratio": ("n_stuttered_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}

BASE_THRESHOLDS = (Threshold("n_words", least=10), Threshold("repeat_ratio", most=0.2))
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("word_length", least=2, most=15),
    Threshold("symbol_ratio", most=0.1),
    Threshold("lettered_ratio", least=0.6, from_words=50),
    Threshold("shouted_ratio", most=0.5),
    Threshold("stop_word_ratio", least=0.02, from_words=50),
    Threshold("stutter_ratio", most=0.4),
    Threshold("dup_line_ratio", most=0.5),
    Threshold("bullet_line_ratio", most=0.9, from_words=50),
    Threshold("ellipsis_line_ratio", most=0.5, from_words=50),
)

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pas pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_REPEAT_WINDOW = 5


def assess_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each document's quality counts, its `failed` metrics and a `kept` flag.

    The output has one row per input row, even for null or duplicate ids. Threshold bounds are inclusive.
    """
    assessed = docs.select(
        col(id_col).alias("id"),
        verdict(col(text_col), thresholds, stop_words).alias("verdict"),
    )
    return assessed.select(
        col("id").alias(id_col),
        "verdict.*",
        (size("verdict.failed") == 0).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    text_col: str = "text",
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every threshold, unchanged."""
    return docs.filter(
        size(verdict(col(text_col), thresholds, stop_words)["failed"]) == 0
    )


def verdict(
    text: Column, thresholds: Sequence[Threshold], stop_words: Collection[str]
) -> Column:
    """Return a struct column with the text's counts and an array of `failed` metrics."""
    text = coalesce(text, lit(""))
    tokenized = struct(
        regexp_extract_all(text, lit(f"{_WORD_CHAR_PATTERN}+"), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)).alias(
            "lines"
        ),
    )

    def compute_counts(parts: Column) -> Column:
        counts = _build_count_columns(text, parts["words"], parts["lines"], stop_words)
        return struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    def apply_thresholds(counts: Column) -> Column:
        failed = array(
            *(
                when(_violates_threshold(threshold, counts), threshold.measure)
                for threshold in thresholds
            )
        )
        return counts.withField("failed", array_compact(failed.cast("array<string>")))

    return _evaluate_once(_evaluate_once(tokenized, compute_counts), apply_thresholds)


def _build_count_columns(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Mapping[str, Column]:
    return {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _repeated_words(words),
        "n_lines": size(lines),
        "n_stop_words": size(
            F.filter(words, lambda word: lower(word).isin(sorted(stop_words)))
        ),
        "n_lettered_words": regexp_count(text, lit(rf"\p{{L}}{_WORD_CHAR_PATTERN}*+")),
        "n_shouted_words": regexp_count(
            text, lit(rf"\p{{Lu}}\p{{Lu}}{_WORD_CHAR_PATTERN}*+")
        ),
        "n_stuttered_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"\A\s*+[-*•‣▪]\s"))
        ),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(r"(?:\.\.\.|…)\s*+\z"))
        ),
    }


def _repeated_words(words: Column) -> Column:
    """Count the words covered by any occurrence of a repeated n-gram of `_REPEAT_WINDOW` words."""
    starts = sequence(lit(1), size(words) - _REPEAT_WINDOW + 1)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, _REPEAT_WINDOW))
    )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeat_starts: Column) -> Column:
        increments = transform(
            repeat_starts,
            lambda start, i: F.least(
                start - get(repeat_starts, i - 1), lit(_REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        return when(
            has_duplicates,
            _evaluate_once(
                _evaluate_once(sort_array(indexed_ngrams), find_repeat_starts),
                count_covered_words,
            ),
        ).otherwise(0)

    return when(
        size(words) > _REPEAT_WINDOW, _evaluate_once(ngrams, count_repeated_words)
    ).otherwise(0)


def _violates_threshold(threshold: Threshold, counts: Column) -> Column:
    metric, min_value, max_value, min_words = threshold
    value = (
        try_divide(*(counts[name] for name in RATIOS[metric]))
        if metric in RATIOS
        else counts[metric]
    )
    return (counts["n_words"] >= min_words) & (
        (value < lit(min_value)) | (value > lit(max_value))
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once. The optimizer could inline a named column at every use."""
    return transform(array(value), func)[0]
