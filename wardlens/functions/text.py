"""Text normalization, vocabulary lookups and phrase matching."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    lpad,
    map_from_arrays,
    nullif,
    regexp_replace,
    struct,
    transform,
    trim,
    try_element_at,
    upper,
    when,
)

from wardlens.rules import MISSING, NON_STANDARD, Vocabulary


def folded(text: Column) -> Column:
    """Lowercase the text and trim leading and trailing spaces. Tabs and line breaks are not trimmed."""
    return lower(trim(text))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def extract_digits(text: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, "[^0-9]+", "")


def code_key(text: Column) -> Column:
    """Normalize a code to its uppercased ASCII letters and digits, or null if it has none."""
    return null_if_empty(upper(regexp_replace(text, "[^A-Za-z0-9]+", "")))


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to at least `width` characters. Unlike `lpad`, this never truncates longer text."""
    return lpad(text, greatest(length(text), lit(width)), lit("0"))


def is_blank(text: Column, placeholders: Iterable[str]) -> Column:
    """Check whether the text is null or, after trimming spaces, one of `placeholders`."""
    return text.isNull() | trim(text).isin(*placeholders)


def contains_any_phrase(text: Column, *phrases: str) -> Column:
    """Check whether the text contains any of `phrases`, ignoring case. The phrases must be lowercase."""
    lowered = lower(text)
    return reduce(or_, map(lowered.contains, phrases))


def first_phrase_label(text: Column, labels_by_phrase: Mapping[str, str]) -> Column:
    """Return the label of the first listed phrase found in the text, ignoring case, or null. Phrases must be lowercase."""
    lowered = lower(text)
    first_branch, *other_branches = [
        (lowered.contains(phrase), label) for phrase, label in labels_by_phrase.items()
    ]
    return reduce(
        lambda acc, branch: acc.when(*branch), other_branches, when(*first_branch)
    )


def standard_value(text: Column, vocabulary: Vocabulary) -> Column:
    """Map the text to its standard vocabulary value, directly or through an alias, or null if there is no match."""
    standard_by_spelling = {value: value for value in vocabulary.standard} | dict(
        vocabulary.aliases
    )
    lookup_map = map_from_arrays(
        lit(list(standard_by_spelling)), lit(list(standard_by_spelling.values()))
    )
    return try_element_at(lookup_map, folded(text))


def vocabulary_flag(text: Column, vocabulary: Vocabulary) -> Column:
    """What is wrong with the text as typed. An alias is non-standard although it can be repaired."""
    return when(is_blank(text, vocabulary.blanks), MISSING).when(
        ~folded(text).isin(*vocabulary.standard), NON_STANDARD
    )


def nearest_word(text: Column, words: Iterable[str], max_edits: int) -> Column:
    """Return a struct (`edits`, `word`) for the closest word by Levenshtein distance.

    Ties are broken alphabetically. The result is null if no word is within `max_edits`.
    """
    distances = transform(
        lit(list(words)),
        lambda word: struct(
            levenshtein(text, word, max_edits).alias("edits"), word.alias("word")
        ),
    )
    return array_min(F.filter(distances, lambda candidate: candidate["edits"] >= 0))
