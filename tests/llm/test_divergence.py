import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallymart.llm import jobs
from tallymart.llm.divergence import (
    jensen_shannon_distance,
    evaluate_document_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
GERMAN_STOPWORDS = ("der", "die", "und", "zu")


def compute_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_clean_corpus():
    english_records = [(n, generate_text(n, 40 + 20 * n), "en") for n in range(20)]
    return english_records + [
        (n, generate_text(n, 300, GERMAN_STOPWORDS), "de") for n in range(20, 40)
    ]


def test_base_metrics_match_python_reference(spark):
    unique_words = [f"w{n}" for n in range(45)]
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(["a"] * n) for n in range(4, 8)),
        "one\n \none\none \n\n \none\r\none",
        " ".join(unique_words + unique_words[:5]),
        " ".join(unique_words[1:] + unique_words[1:6]),
        "ab c d e f | a bc d e f",
        "a b x c d a b y c d",
        "a b x c d a b y c d a b x c d",
        generate_text(1, 40_000) + " " + generate_text(1, 700),
    ]
    result_df = evaluate_document_quality(documents(spark, texts)).select(
        "doc_id", *BASE_METRIC_COLUMNS
    )
    assert rows(result_df) == [
        (n, *compute_base_metrics(text)) for n, text in enumerate(texts)
    ]


def test_rejects_corrupted_texts_even_when_their_duplicates_dominate(spark):
    # Synthetic, deliberately corrupted text.
    text = generate_text(99, 300)
    corrupted_texts = [
        text.upper(),
        text.replace(" ", "### "),
        re.sub("[kml]", "7", text),
    ]
    corrupted_texts.append(generate_text(98, 300, GERMAN_STOPWORDS))
    records = make_clean_corpus() + [
        (100 + n, corrupted_texts[n % 4], "en") for n in range(80)
    ]
    quality_df = evaluate_document_quality(documents(spark, records)).select(
        "doc_id", "base_failed", "kept"
    )
    assert rows(quality_df) == [(row[0], False, row[0] < 100) for row in records]


@pytest.mark.parametrize(
    "common",
    [("kuitenkin", "jälkeen", "mukaan", "kanssa"), ("है", "के", "में", "மற்றும்")],
)
def test_stopwords_can_be_long_or_contain_combining_marks(spark, common):
    # Synthetic data: the last document lacks the stopwords of its language.
    records = [(n, generate_text(n, 300, common), "xx") for n in range(20)]
    records.append((20, generate_text(20, 300, GERMAN_STOPWORDS), "xx"))
    quality_df = evaluate_document_quality(documents(spark, records)).select(
        "doc_id", "base_failed", "kept"
    )
    assert rows(quality_df) == [(n, False, n < 20) for n in range(21)]


def test_skips_inapplicable_distance_checks_for_short_texts_and_unknown_languages(
    spark,
):
    extra_records = [
        (100, "A B C D E F G H I J", "en"),
        (101, generate_text(1, 20, GERMAN_STOPWORDS), "en"),
        (102, generate_text(2, 200).upper(), "xx"),
        *(
            (103 + n, generate_text(200 + n, 200, GERMAN_STOPWORDS[: 1 + n % 4]), None)
            for n in range(10)
        ),
    ]
    quality_df = evaluate_document_quality(
        documents(spark, make_clean_corpus() + extra_records)
    ).filter("doc_id >= 100")
    result_df = quality_df.selectExpr(
        "doc_id", "isnull(class_distance)", "isnull(word_distance)", "kept"
    )
    assert rows(result_df) == [
        (row[0], row[0] in (100, 102), True, True) for row in extra_records
    ]


def test_filter_preserves_passing_rows_regardless_of_ids_and_columns(spark):
    valid_records = [
        *make_clean_corpus(),
        *make_clean_corpus()[:1],
        (None, generate_text(77, 100), "en", None),
    ]
    docs = documents(spark, [*valid_records, (None, None), (1, "too short")])
    assert rows(filter_by_quality(with_conflicting_columns(docs))) == rows(
        with_conflicting_columns(documents(spark, valid_records))
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_document_quality(documents(spark, [])).isEmpty()


def test_jensen_shannon_distance_matches_known_values(spark):
    histogram_pairs = [
        ([1, 3], [2, 6]),
        ([1, 0], [0, 5]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
    ]
    distances = (
        spark.range(1)
        .select(
            *(jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in histogram_pairs)
        )
        .first()
    )
    assert distances[:3] == pytest.approx((0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))))
    assert distances[3] is None


def test_job_matches_reference_metrics_and_quality_labels(spark, medium_dir):
    verdicts = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, medium_dir).collect()
    }
    for doc in read_parquet_rows(medium_dir):
        assert tuple(
            verdicts[doc["doc_id"]][name] for name in BASE_METRIC_COLUMNS
        ) == compute_base_metrics(doc["text"])
    confusion_matrix = Counter(
        (label["quality"], verdict.kept)
        for label in read_parquet_rows(medium_dir, "labels")
        if not (verdict := verdicts[label["doc_id"]]).base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
