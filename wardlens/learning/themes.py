"""Find recurring themes in descriptions that match no key phrase.

Boilerplate about the shift or the outcome roughly follows the overall category distribution. A phrase is
discriminative when it recurs and its category distribution clearly differs, whether it concentrates in one category
or several. Each description is assigned to the theme of its strongest discriminative phrase, which groups
overlapping phrases into one theme.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_remove,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    desc,
    explode,
    isnull,
    least,
    length,
    lit,
    log1p,
    lower,
    max_by,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wardlens.operators.joins import lookup_join
from wardlens.sources.scratch import materialize

_FALLBACK_CATEGORY = "other"
_WORD_PATTERN = r"\p{L}++(?:['’-]\p{L}++)*+"
# Boundary stop words: a phrase may start with an article but not end with one; linking words may do neither.
_ARTICLES = "a|an|the|his|her|their"
_LINKING_WORDS = "and|or|but|of|in|on|at|to|for|from|with|by|as|into|after|before|during|was|were|is|are|had|has|been"


def extract_description_themes(
    incidents: DataFrame,
    max_phrase_words: int = 6,
    min_share: float = 0.001,
    min_incidents: int = 3,
    min_divergence: float = 0.5,
    max_related: int = 3,
) -> DataFrame:
    """Return one row per theme, largest first, from standardized incidents that still have their descriptions.

    `theme` is a phrase of one to `max_phrase_words` words that occurs in at least `min_share` and `min_incidents` of
    the unmatched incidents; it can be used as a key phrase unchanged. Its category distribution must differ from the
    overall one by a chi-squared divergence of `min_divergence`, or less if it is common enough to shape the overall
    distribution. `suggestion` is "key phrase" if most reporters agree on a category other than the fallback, and
    "new category" otherwise. `related_phrases` lists up to `max_related` other discriminative phrases that cover the
    most text in the theme's descriptions.
    """
    unmatched_df = materialize(
        incidents.filter(isnull("category_reclassified")).select(
            "incident_id",
            coalesce("category", lit(_FALLBACK_CATEGORY)).alias("category"),
            _extract_ngrams(col("description"), max_phrase_words).alias("phrases"),
        )
    )
    occurrences = unmatched_df.select(
        "incident_id", "category", explode("phrases").alias("phrase")
    )
    category_sizes = dict(unmatched_df.groupBy("category").count().collect())
    has_min_support = col("support") >= max(
        min_incidents, min_share * sum(category_sizes.values())
    )
    discriminative_phrases = materialize(
        _find_discriminative_phrases(
            occurrences.groupBy("phrase", "category").count(),
            category_sizes,
            min_divergence,
        ).filter(has_min_support)
    )
    assignments = materialize(
        lookup_join(
            occurrences, discriminative_phrases, "phrase", "incident_id", "inner"
        )
        .groupBy("incident_id", "category")
        .agg(collect_list(struct("strength", "phrase")).alias("found"))
        .select(
            "incident_id",
            "category",
            array_max("found")["phrase"].alias("theme"),
            "found.phrase",
        )
    )

    theme_category_counts = assignments.groupBy("theme", "category").agg(
        F.count("*").alias("count"), F.min("incident_id").alias("first")
    )
    themes = theme_category_counts.groupBy("theme").agg(
        F.sum("count").alias("incident_count"),
        F.max(struct("count", "category", "first")).alias("usual"),
    )
    # Retest after assignment: a phrase that is discriminative only inside stronger phrases is left with
    # unrelated descriptions, which don't form a theme.
    confirmed_themes = _find_discriminative_phrases(
        theme_category_counts.withColumnRenamed("theme", "phrase"),
        category_sizes,
        min_divergence,
    )
    top_category_share = col("usual.count") / col("incident_count")
    has_majority_category = (col("usual.category") != _FALLBACK_CATEGORY) & (
        top_category_share > 0.5
    )
    return (
        themes.filter(col("incident_count") >= min_incidents)
        .join(confirmed_themes.select(col("phrase").alias("theme")), "theme")
        .join(_find_related_phrases(assignments, max_related), "theme", "left")
        .select(
            "theme",
            "incident_count",
            col("usual.category").alias("usual_category"),
            F.round(top_category_share, 3).alias("usual_category_share"),
            when(has_majority_category, "key phrase")
            .otherwise("new category")
            .alias("suggestion"),
            "related_phrases",
            col("usual.first").alias("example_incident_id"),
        )
        .orderBy(desc("incident_count"), "theme")
    )


def _extract_ngrams(text: Column, max_words: int) -> Column:
    """Return the distinct lowercase n-grams of up to `max_words` words. N-grams overlap but never span punctuation."""

    def ngrams_of_length(n: int) -> Column:
        ngram_pattern = rf"(?!(?:{_LINKING_WORDS}) )(?:{_WORD_PATTERN} ){{{n - 1}}}(?!(?:{_ARTICLES}|{_LINKING_WORDS})(?!\p{{L}})){_WORD_PATTERN}"
        return regexp_extract_all(
            lower(text), lit(f"(?=({ngram_pattern}|)){_WORD_PATTERN}"), 1
        )

    return array_remove(
        array_distinct(concat(*map(ngrams_of_length, range(1, max_words + 1)))), ""
    )


def _find_discriminative_phrases(
    phrase_counts: DataFrame, category_sizes: Mapping[str, int], min_divergence: float
) -> DataFrame:
    """Return each `phrase` whose category distribution diverges from `category_sizes`, with `support` and `strength`.

    Strength increases with the phrase's support, word count and divergence.
    """
    total = sum(category_sizes.values())
    count = col("count")
    support = col("support")
    category_shares = (
        when(col("category") == name, size / total)
        for name, size in category_sizes.items()
    )
    # Counting pairs of distinct occurrences keeps the estimate unbiased: boilerplate averages 0, however rare it is.
    same_category_pairs = F.sum(
        count * (count - 1.0) / coalesce(*category_shares, lit(1))
    )
    divergence = F.round(try_divide("like_pairs", support * (support - 1.0)) - 1, 9)
    noise_margin = 2 * (2 * len(category_sizes)) ** 0.5 / support
    max_divergence = total / support - 1
    return (
        phrase_counts.groupBy("phrase")
        .agg(F.sum(count).alias("support"), same_category_pairs.alias("like_pairs"))
        .filter(
            divergence
            >= min_divergence * least(max_divergence / 2, lit(1)) + noise_margin
        )
        .select(
            "phrase",
            support,
            (support * F.size(split("phrase", " ")) * log1p(divergence)).alias(
                "strength"
            ),
        )
    )


def _find_related_phrases(assignments: DataFrame, max_related: int) -> DataFrame:
    """Return the top `max_related` related phrases for each theme.

    Phrases that occur in exactly the same descriptions are parts of one expression, so only the longest is kept.
    """
    rank_window = Window.partitionBy("theme").orderBy(
        desc(col("count") * length("phrase")), "phrase"
    )
    ranked_phrases = sort_array(collect_list(struct("rank", "phrase")))["phrase"]
    return (
        assignments.select("theme", "incident_id", explode("phrase").alias("phrase"))
        .filter(~contains("theme", "phrase"))
        .groupBy("theme", "phrase")
        .agg(
            F.count("*").alias("count"), bit_xor(xxhash64("incident_id")).alias("users")
        )
        .groupBy("theme", "count", "users")
        .agg(max_by("phrase", struct(length("phrase"), "phrase")).alias("phrase"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_related)
        .groupBy("theme")
        .agg(array_join(ranked_phrases, "; ").alias("related_phrases"))
    )
