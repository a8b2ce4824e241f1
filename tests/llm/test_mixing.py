import random
from collections import Counter
from itertools import accumulate

import pytest

from tallymart.llm import jobs
from tallymart.llm.mixing import assign_cyclic_weights, mix_sources
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_parquet_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, rows

SOURCE_WEIGHTS = {"hot": 1.0, "small": 5.0, "middle": 2.0, None: 2.0}


def create_weights_df(spark, weights):
    return create_df(spark, "source string, weight double", *weights.items())


def targets(sizes, weights, budget, epochs):
    """Allocate the budget by weight, redistributing any excess over a source's epoch cap."""
    remaining, active_weights, capped_targets = (
        budget * sum(sizes.values()),
        dict(weights),
        {},
    )
    while active_weights:
        shares = {
            name: remaining * weight / sum(active_weights.values())
            for name, weight in active_weights.items()
        }
        capped_sources = [
            source
            for source in active_weights
            if shares[source] > epochs * sizes[source]
        ]
        if not capped_sources:
            return capped_targets | shares
        for source in capped_sources:
            capped_targets[source] = epochs * sizes[source]
            remaining -= capped_targets[source]
            del active_weights[source]
    return capped_targets


def make_skewed_rows():
    rng = random.Random(1)
    sources = rng.choices(list(SOURCE_WEIGHTS), [60, 2, 20, 18], k=600)
    return [
        (n, "w " * rng.randint(0, 40), "en", source) for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize("budget, epochs", [(0.3, 1), (1.5, 2), (4.0, 3)])
def test_mix_fills_budget_in_finish_time_order(spark, budget, epochs):
    records = make_skewed_rows()
    source_sizes = Counter()
    for _, text, _, source in records:
        source_sizes[source] += len(split_words(text))
    mix = mix_sources(
        documents(spark, records),
        create_weights_df(spark, SOURCE_WEIGHTS),
        budget,
        epochs,
    )

    schedule = mix.schedule.orderBy("mix_end").collect()
    sampled_sizes = Counter()
    for row in schedule:
        sampled_sizes[row.source] += row.size
        assert row.finish_time == sampled_sizes[row.source] / SOURCE_WEIGHTS[row.source]
    assert [row.finish_time for row in schedule] == sorted(
        row.finish_time for row in schedule
    )
    assert [row.mix_end for row in schedule] == list(
        accumulate(row.size for row in schedule)
    )
    assert 0 <= min(budget, epochs) * source_sizes.total() - sampled_sizes.total() < 40

    expected_targets = targets(source_sizes, SOURCE_WEIGHTS, budget, epochs)
    copy_counts = Counter(r.doc_id for r in schedule)
    assert all(
        abs(sampled_sizes[source] - expected_targets[source]) <= 80
        for source in SOURCE_WEIGHTS
    )
    for row in mix.documents.collect():
        assert row.target == pytest.approx(expected_targets[row.source])
        assert row.taken == copy_counts[row.doc_id] * row.size <= epochs * row.size


def test_rows_are_returned_in_schedule_order(spark):
    docs = documents(spark, make_skewed_rows())
    mix = mix_sources(
        docs, create_weights_df(spark, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )
    scheduled_ids = mix.schedule.orderBy("mix_end").select("doc_id").collect()
    assert mix.rows_of(docs).select("doc_id").collect() == scheduled_ids


def test_sampling_depends_on_seed_not_partitioning(spark):
    def run_mix(num_partitions, seed):
        docs = documents(spark, make_skewed_rows(), num_partitions)
        return rows(
            mix_sources(
                docs, create_weights_df(spark, SOURCE_WEIGHTS), 0.5, seed=seed
            ).documents
        )

    assert run_mix(1, seed=0) == run_mix(7, seed=0) != run_mix(7, seed=1)


def test_breaks_finish_time_ties_by_source_and_excludes_unweighted_sources(spark):
    docs = documents(
        spark, [(n, "two words", "en", source) for n, source in enumerate("cbade")]
    )
    mix = mix_sources(
        docs, create_weights_df(spark, {"a": 1.0, "b": 1.0, "c": 1.0, "d": 0.0}), 0.5
    )
    assert rows(mix.schedule.select("source", "mix_end")) == [("a", 2), ("b", 4)]
    assert (
        rows(mix.documents.filter("doc_id > 2").select("target", "taken"))
        == [(0, 0)] * 2
    )


def test_edge_case_rows_repeat_once_per_epoch_with_columns_preserved(spark):
    records = [
        *EDGE_CASE_TEXTS,
        (4, "x"),
        (None, "no id", None, None),
        (50, "long " * 100_000),
    ]
    docs = with_conflicting_columns(documents(spark, records))
    mix = mix_sources(docs, assign_cyclic_weights(docs, [1]), budget=2, max_epochs=2)
    assert mix.documents.count() == len(records)
    assert rows(mix.rows_of(docs)) == [
        r for r in rows(docs) if split_words(r[1]) for _ in range(2)
    ]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "\uffee", "😀", None]
    docs = documents(
        spark, [(n, "", "en", source) for n, source in enumerate(sources * 2)]
    )
    assert dict(rows(assign_cyclic_weights(docs, (3, 1, 2)))) == dict(
        zip(sources, (3, 1, 2, 3, 1))
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words_produces_empty_mix(spark, texts):
    mix = jobs.training_mix(documents(spark, texts))
    assert rows(mix.documents.select("target", "taken")) == [(0, 0)] * len(texts)


def test_job_meets_source_targets_within_one_document(spark, medium_dir):
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in read_parquet_rows(medium_dir):
        source_sizes[doc["source"]] += len(split_words(doc["text"]))
    weights = {
        source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted(source_sizes))
    }
    expected_targets = targets(source_sizes, weights, 1.5, 2)
    report = jobs.source_mix(spark, medium_dir).collect()
    for row in report:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(expected_targets[row.source])
        sampled_sizes[row.source] += row.taken
    max_doc_size = max(row.size for row in report)
    assert all(
        abs(sampled_sizes[source] - expected_targets[source]) <= max_doc_size
        for source in source_sizes
    )
