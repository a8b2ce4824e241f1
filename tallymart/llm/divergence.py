"""Evaluate document quality by divergence from a per-language reference distribution.

Each document has two histograms: one over character classes, and one over the most common words of
its language plus an "other" bin. A language's reference is the median proportion of each bin across
its distinct texts, which is robust to outliers and duplicates. A document is rejected if either
histogram is too far from the reference by Jensen-Shannon distance. Everything runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymart.llm.documents import (
    ROW_KEY,
    WORD,
    let,
    lines,
    row_key,
    get_unused_column_name,
    words,
)
from tallymart.operators.joins import join
from tallymart.workspace import WorkingTables, materialize

SYMBOL = r"[#*$%&|<>]"

# Character classes in bin order: plain letters, the marked classes, then punctuation (all else).
_PLAIN_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_MARKED_CLASSES = (SYMBOL, r"[\p{Lu}\p{Lt}]", r"\p{N}")
_NUM_CHAR_CLASSES = len(_MARKED_CLASSES) + 2

# Letters, plus the combining marks and zero-width joiners that many scripts use within words.
_ALPHABETIC_WORD = r"\A\p{L}[\p{L}\p{M}\u200C\u200D]*+\z"

_REPEAT_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality filter. Distances range from 0 to 1.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated 5-grams to pass the base rules.
        common_words: Number of most common words per language that get their own bin.
        max_class_distance: Maximum character-class distance for a long text.
        max_word_distance: Maximum common-word distance for a long text.
        min_chars_judged: Minimum number of characters in words for the class check to apply.
        min_words_judged: Minimum word count for the common-word check to apply.
        min_reference_texts: Minimum number of distinct texts with at least ``min_words_judged``
            words needed to build a language's reference.
        noise_allowance: The thresholds widen by this multiple of the divergence expected from
            sampling noise. The word count is the sample size for character classes too.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    common_words: int = 16
    max_class_distance: float = 0.18
    max_word_distance: float = 0.18
    min_chars_judged: int = 50
    min_words_judged: int = 50
    min_reference_texts: int = 10
    noise_allowance: float = 2.0


def evaluate_document_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return quality metrics and a pass/fail flag per row. ``lang`` is the document's language.

    The output columns are ``doc_id``, ``lang``, the row key, and:

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their characters and ``SYMBOL``;
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: number of words in 5-grams that occur more than once in the text;
    - ``base_failed``: whether the text is too short or too repetitive;
    - ``class_distance`` and ``word_distance``: null if the text is too short or has no reference;
    - ``kept``: whether it passes the base rules and neither distance exceeds its threshold.

    A null text has no words, so it fails. Documents without a language share a character-class
    reference and skip the common-word check. Word frequency ties are broken lexicographically. Long
    texts are not truncated, and null or duplicate ids pass through. Other columns are ignored, and
    empty input gives empty output.
    """
    texts = docs.select("doc_id", *row_key(), F.col("lang").cast("string"), "text")
    with WorkingTables() as working_tables:
        common_words = working_tables.keep(_find_common_words(texts, thresholds))
        metrics = F.inline(
            F.array(_compute_text_metrics(F.col("text"), F.col("common")))
        )
        profiles = materialize(
            texts.join(common_words, "lang", "left").select(
                "doc_id", *ROW_KEY, "lang", metrics
            )
        )
    references = materialize(_build_reference_profiles(profiles, thresholds))
    joined = join(profiles, references, ["lang"], "left", match_nulls=True)

    n_words = F.col("n_words")
    word_chars = F.col("word_chars")
    is_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    class_distance = jensen_shannon_distance(
        F.col("class_counts"), F.col("class_shares")
    )
    word_distance = jensen_shannon_distance(F.col("word_counts"), F.col("word_shares"))
    scored = joined.withColumns(
        {
            "base_failed": (n_words < thresholds.min_words) | is_repetitive,
            "class_distance": F.when(
                word_chars >= thresholds.min_chars_judged, class_distance
            ),
            "word_distance": F.when(
                n_words >= thresholds.min_words_judged, word_distance
            ),
        }
    )

    def is_within_limit(distance_column: str, limit: float, num_bins: int) -> Column:
        sampling_noise = F.try_divide(
            F.lit((num_bins - 1) / (8 * math.log(2))), n_words
        )
        adjusted_limit = F.sqrt(limit**2 + thresholds.noise_allowance * sampling_noise)
        return F.coalesce(F.col(distance_column) <= adjusted_limit, F.lit(True))

    passes_checks = (
        ~F.col("base_failed")
        & is_within_limit(
            "class_distance", thresholds.max_class_distance, _NUM_CHAR_CLASSES
        )
        & is_within_limit(
            "word_distance", thresholds.max_word_distance, thresholds.common_words + 1
        )
    )
    histogram_columns = ("class_counts", "class_shares", "word_counts", "word_shares")
    return scored.withColumn("kept", passes_checks).drop(*histogram_columns)


def filter_by_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the rows that pass ``evaluate_document_quality``, unchanged."""
    key_column = get_unused_column_name(docs, "rejected")
    rejected = (
        evaluate_document_quality(docs, thresholds)
        .filter("NOT kept")
        .select(F.struct(*ROW_KEY).alias(key_column))
    )
    return docs.join(
        rejected.hint("merge"), F.struct(*row_key()) == F.col(key_column), "anti"
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 distance of two histograms of any scale; null if one is null or all zero."""

    def normalize(counts: Column) -> Column:
        return let(
            _array_sum(counts),
            lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        normalize(left), normalize(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _find_common_words(texts: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return each language's top words by document frequency, without normalizing them."""
    word = F.explode(F.array_distinct(words(F.col("text")))).alias("word")
    doc_words = texts.filter("lang IS NOT NULL").select("lang", word)
    doc_freqs = (
        doc_words.filter(F.col("word").rlike(_ALPHABETIC_WORD))
        .groupBy("lang", "word")
        .count()
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    return (
        doc_freqs.withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") <= thresholds.common_words)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("word")).alias("common"))
    )


def _compute_text_metrics(text: Column, common_words: Column) -> Column:
    non_blank_lines = F.filter(
        lines(F.coalesce(text, F.lit(""))), lambda line: line.rlike(WORD)
    )
    n_dup_lines = let(
        non_blank_lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )

    def build_metrics(tokens: Column) -> Column:
        return let(
            let(F.array_join(tokens, ""), _count_char_classes),
            lambda class_counts: F.struct(
                F.size(tokens).cast("long").alias("n_words"),
                _array_sum(class_counts).cast("long").alias("word_chars"),
                class_counts[1 + _MARKED_CLASSES.index(SYMBOL)]
                .cast("long")
                .alias("n_symbols"),
                n_dup_lines.cast("long").alias("n_dup_lines"),
                _count_repeated_words(tokens).cast("long").alias("n_repeat_words"),
                class_counts.alias("class_counts"),
                _count_common_words(tokens, common_words).alias("word_counts"),
            ),
        )

    return let(words(text), build_metrics)


def _count_char_classes(characters: Column) -> Column:
    """Count characters by class. Plain letters are stripped first so later regexes scan less."""

    def build_histogram(remaining: Column) -> Column:
        plain_count = F.length(characters) - F.length(remaining)
        marked_counts = F.array(
            *[F.regexp_count(remaining, F.lit(pattern)) for pattern in _MARKED_CLASSES]
        )
        return F.array_prepend(
            _with_remainder(marked_counts, F.length(remaining)), plain_count
        )

    without_ascii_lower = F.regexp_replace(characters, "[a-z]+", "")
    return let(
        F.regexp_replace(without_ascii_lower, _PLAIN_LETTERS, ""), build_histogram
    )


def _count_common_words(tokens: Column, common_words: Column) -> Column:
    def assign_bins(words_csv: Column) -> Column:
        return F.array_remove(
            F.transform(tokens, lambda word: F.find_in_set(word, words_csv)), 0
        )

    def count_per_bin(bins: Column) -> Column:
        return F.transform(
            common_words,
            lambda _, i: F.size(bins) - F.size(F.array_remove(bins, i + 1)),
        )

    return _with_remainder(
        let(let(F.array_join(common_words, ","), assign_bins), count_per_bin),
        F.size(tokens),
    )


def _with_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts, lambda arr: F.array_append(arr, total - _array_sum(arr).cast("int"))
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words in repeated n-grams. Only n-grams that share a hash are compared as text."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(
            " ", *[tokens[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]
        )
        return F.struct(ngram.alias("words"), start.alias("start"))

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(
                start - F.get(repeat_starts, i - 1), F.lit(_REPEAT_NGRAM_SIZE)
            )

        return _array_sum(F.transform(repeat_starts, count_new_words))

    def count_from_hashes(hashes: Column) -> Column:
        candidates = F.transform(_find_duplicate_hash_positions(hashes), build_ngram)
        repeat_starts = F.sort_array(
            _find_duplicates_by_key(candidates, lambda ngram: ngram["words"])["start"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(repeat_starts, count_covered_words)
        )

    too_short = F.size(tokens) <= _REPEAT_NGRAM_SIZE
    return F.when(too_short, 0).otherwise(let(_hash_ngrams(tokens), count_from_hashes))


def _find_duplicate_hash_positions(hashes: Column) -> Column:
    """Return the indices of hashes whose lower 32 bits are not unique.

    Those bits and the index are packed into a single long for sorting.
    """
    packed = F.transform(hashes, lambda value, i: F.shiftleft(value, 32).bitwiseOR(i))
    duplicates = _find_duplicates_by_key(packed, lambda value: F.shiftright(value, 32))
    return F.transform(
        duplicates, lambda value: value.bitwiseAND(2**31 - 1).cast("int")
    )


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values with a duplicate ``key``. Sorting them must make equal keys adjacent."""

    def select_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, i: Column) -> Column:
            return key(value).isin(
                key(F.get(sorted_values, i - 1)), key(F.get(sorted_values, i + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), select_duplicates)


def _hash_ngrams(tokens: Column) -> Column:
    """Hash each n-gram by its first and last bigrams, which takes only two passes."""

    def zip_with_offset(
        values: Column, offset: int, combine: Callable[[Column, Column], Column]
    ) -> Column:
        left, right = (
            F.slice(values, start, F.size(values) - offset) for start in (1, 1 + offset)
        )
        return F.zip_with(left, right, combine)

    def combine_bigrams(hashes: Column) -> Column:
        return zip_with_offset(
            hashes, _REPEAT_NGRAM_SIZE - 2, lambda a, b: F.shiftleft(a, 1).bitwiseXOR(b)
        )

    return let(
        zip_with_offset(tokens, 1, lambda a, b: F.xxhash64(a, b)), combine_bigrams
    )


def _build_reference_profiles(
    profiles: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each language's median bin proportions. Rounding bounds the median's buffer size."""

    def median_proportions(
        counts_column: str, total_column: str, num_bins: int
    ) -> Column:
        proportions = (
            F.round(F.get(counts_column, i) / F.col(total_column), 4)
            for i in range(num_bins)
        )
        return F.array_compact(F.array(*map(F.median, proportions)))

    eligible = profiles.filter(F.col("n_words") >= max(thresholds.min_words_judged, 1))
    columns = [
        "lang",
        "key_text",
        "n_words",
        "word_chars",
        "class_counts",
        "word_counts",
    ]
    return (
        eligible.select(columns)
        .distinct()
        .groupBy("lang")
        .agg(
            F.count("*").alias("texts"),
            median_proportions("class_counts", "word_chars", _NUM_CHAR_CLASSES).alias(
                "class_shares"
            ),
            median_proportions(
                "word_counts", "n_words", thresholds.common_words + 1
            ).alias("word_shares"),
        )
        .filter(F.col("texts") >= thresholds.min_reference_texts)
        .drop("texts")
    )
