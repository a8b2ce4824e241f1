import pytest

from tallymart.operators.joins import join, join_all, join_dimension
from tallymart.operators.skew import salt_hot_keys
from tallymart.workspace import materialize
from tests.support import create_df, rows


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and another third a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(900, numPartitions=4).selectExpr("id AS fact", key_expr)


@pytest.fixture
def dimension(spark):
    names_by_key = {0: "hot", 2: "cold", None: "none", 1: "idle"}
    return create_df(spark, "key int, name string", *names_by_key.items())


def test_null_safe_join_is_opt_in(spark):
    keys_df = create_df(spark, "key int", 1, None)
    assert rows(join(keys_df, keys_df, ["key"])) == [(1,)]
    assert rows(join(keys_df, keys_df, ["key"], match_nulls=True)) == [(1,), (None,)]


def test_join_all_takes_shared_column_from_first_input_even_if_null(spark):
    input_dfs = [
        create_df(spark, f"key int, day int, c{n} int", (1, n or None, n))
        for n in range(3)
    ]
    joined_df = join_all(input_dfs, ["key"])
    assert joined_df.first().asDict() == {
        "key": 1,
        "day": None,
        "c0": 0,
        "c1": 1,
        "c2": 2,
    }


def test_salting_splits_only_hot_keys(facts, dimension):
    (salted_df, replicated_df), salt_columns = salt_hot_keys(
        [facts, dimension], ["key"], crowded=[0]
    )
    assert (
        max(
            row["count"]
            for row in salted_df.groupBy("key", *salt_columns).count().collect()
        )
        < 900 / 16
    )
    assert replicated_df.filter("name IN ('cold', 'idle')").count() == 2


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_dimension_join_matches_unsalted_join_across_key_types(
    facts, dimension, how
):
    assert rows(join_dimension(facts, dimension, ["key"], how)) == rows(
        facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_unsalted_join_with_two_skewed_inputs(
    facts, dimension, match_nulls
):
    other_facts_df = facts.filter("fact < 30").withColumnRenamed("fact", "other")
    input_dfs = [facts, dimension, other_facts_df]
    salted_df = join_all(input_dfs, ["key"], match_nulls, crowded=[0, 2])
    assert rows(salted_df) == rows(join_all(input_dfs, ["key"], match_nulls))


def test_materialized_duplicates_of_hot_key_get_different_salts(spark, dimension):
    duplicates_df = materialize(
        spark.range(600).selectExpr("0 AS key", "'same' AS value")
    )
    (salted_df, _), salt_columns = salt_hot_keys(
        [duplicates_df, dimension], ["key"], crowded=[0]
    )
    assert salted_df.select(*salt_columns).distinct().count() > 16
    assert (
        rows(join_dimension(duplicates_df, dimension, ["key"]))
        == [(0, "same", "hot")] * 600
    )
