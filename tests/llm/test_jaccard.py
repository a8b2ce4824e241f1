import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import jobs, jobs_sql
from tallymart.llm.count_tree import CountTree
from tallymart.llm.hashing import build_shingle_sets
from tallymart.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from tallymart.llm.neighbourhoods import build_neighbourhoods
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    generate_text,
    smallest_reachable,
    with_conflicting_columns,
    split_words,
)
from tests.support import query_duckdb, rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text, width):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_links(sets, threshold):
    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def make_near_duplicate_texts():
    """Return near-duplicates around the threshold, a chain of edits, and texts sharing a passage."""
    base = generate_text(1, 120)
    passage = generate_text(2, 70)
    edit_chain = [generate_text(3, 90)]
    for step in range(12):
        edit_chain.append(mutate_text(edit_chain[-1], step, 1))
    long_text = generate_text(4, 30_000)
    return [
        *(mutate_text(base, seed, 1 + seed % 4) for seed in range(70)),
        *(f"{generate_text(100 + seed, 1 + seed)} {passage}" for seed in range(30)),
        *edit_chain[::-1],
        *[base, base.upper(), "a b", "A\tb", "a b c", "É", "é"],
        *[long_text, mutate_text(long_text, 0, 50)],
        *EDGE_CASE_TEXTS * 2,
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"), [(4, 0.85, 512), (5, 0.8, 6), (1, 0.5, 40)]
)
def test_components_match_brute_force(spark, width, threshold, block_sets):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids = smallest_reachable(
        range(len(shingle_sets)), brute_force_links(shingle_sets, threshold)
    )
    result_df = jaccard_components(
        documents(spark, texts), width, threshold, block_sets
    )
    assert rows(result_df) == [
        (n, len(shingle_sets[n]), component_ids[n]) for n in range(len(shingle_sets))
    ]


def test_pairs_and_members_cover_all_links(spark):
    texts = make_near_duplicate_texts()
    shingle_sets = [shingles(text, 5) for text in texts]
    members_df, pairs_df = jaccard_pairs(documents(spark, texts), block_sets=16)
    canonical_ids = [
        shingle_sets.index(tokens) if tokens else n
        for n, tokens in enumerate(shingle_sets)
    ]
    assert [row[2] for row in rows(members_df)] == canonical_ids
    assert rows(pairs_df) == [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in brute_force_links(shingle_sets, 0.8)
        if canonical_ids[a] == a and canonical_ids[b] == b
    ]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"{prefix}{n}" for prefix in "ab" for n in range(20)]
    texts = [
        " ".join(part) for part in (words[:20], words[:17], words[20:], words[20:36])
    ]
    result_df = jaccard_components(documents(spark, texts), width=1, threshold=0.85)
    assert [row[2] for row in rows(result_df)] == [0, 0, 2, 3]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    records = [
        (7, text),
        (7, text),
        (9, mutate_text(text, 1, 1)),
        (None, text),
        (3, None, None, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*records, (5, "one text"), (5, "another")])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        rows(deduplicated_df)
    ) <= set(rows(docs))
    assert rows(deduplicated_df.select("doc_id")) == [(3,), (5,), (7,)]


def test_empty_input_returns_no_rows(spark):
    assert rows(jaccard_components(documents(spark, []))) == []


def test_shared_passage_does_not_create_neighbourhood(spark):
    texts = pa.array(
        [f"{generate_text(seed, 60)} {generate_text(-1, 60)}" for seed in range(2, 40)]
    )
    records = [
        (n, len(tokens), tokens.tolist())
        for n, tokens in enumerate(build_shingle_sets(texts, 5))
    ]
    sets_df = spark.createDataFrame(
        records, "set_id long, size long, shingles array<long>"
    )
    assert build_neighbourhoods(sets_df, Fraction(4, 5)).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=60),
    st.sampled_from([0.2, 0.5, 0.85, 1.0]),
)
def test_count_tree_pairs_match_brute_force(sets, threshold):
    tree = CountTree(
        [np.array(sorted(tokens)) for tokens in sets], Fraction(str(threshold))
    )
    assert sorted(pair[:2] for pair in tree.similar_pairs()) == brute_force_links(
        sets, threshold
    )


def test_count_tree_bound_prunes_unrelated_candidates():
    texts = [generate_text(seed, 150) for seed in range(300)]
    tree = CountTree(
        build_shingle_sets(pa.array([*texts, mutate_text(texts[8], 0, 1)]), 5),
        Fraction(4, 5),
    )
    assert list(tree.candidates(np.arange(301))) == [(8, 300)]


def test_job_matches_reference_sql(spark, medium_dir):
    result_df = jobs.near_copy_groups(spark, medium_dir)
    assert rows(result_df) == query_duckdb(medium_dir, jobs_sql.NEAR_COPY_GROUPS)
