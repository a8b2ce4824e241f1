"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from tallymart.jobs import history, quality, reports, shaping
from tallymart.jobs.extracts import CATALOGUE, COUNT_MART, read_latest_rows
from tallymart.plans.tables import build_all_tables
from tests.support import get_physical_plan, settings


@pytest.fixture(autouse=True)
def large_tables(spark):
    """Disable automatic broadcast joins to simulate planning for large tables."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, conf_overrides):
        yield


def test_report_preaggregates_and_joins_without_extra_shuffle(spark, small_dir):
    cleaned_tables = {
        name: read_latest_rows(spark, small_dir, name)
        for name in CATALOGUE.clean_tables
    }
    plan = get_physical_plan(build_all_tables(CATALOGUE, cleaned_tables)[COUNT_MART])
    shuffle_inputs = re.findall(r"Exchange .*\n(.*)", plan)
    assert len(shuffle_inputs) == 4 and all(
        "partial_" in line for line in shuffle_inputs
    )
    assert "struct<row_no:bigint,anime_id:bigint,score:bigint,votes:bigint>" in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan


@pytest.mark.parametrize(
    "job",
    [
        shaping.backfill_load_dates,
        shaping.backfill_per_title,
        shaping.number_by_load_day,
        history.votes_with_stats_as_of,
    ],
)
def test_windows_over_raw_rows_are_range_partitioned(spark, small_dir, job):
    plan = get_physical_plan(job(spark, small_dir))
    [window_node] = [
        line for line in plan.splitlines() if "Window" in line and "_inside" in line
    ]
    assert "], [_range#" in window_node
    assert not re.search("SortMergeJoin|Cartesian|NestedLoop|Python|_cuts", plan)


def test_top_titles_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_physical_plan(reports.top_titles_per_quarter(spark, small_dir))
    assert re.search(
        r"Exchange hashpartitioning\(_year.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_keep_first_deduplicates_before_shuffle_without_struct_packing(
    spark, small_dir
):
    plan = get_physical_plan(shaping.dedup_keep_first(spark, small_dir))
    [shuffle_input] = re.findall(r"Exchange .*\n(.*)", plan)
    assert (
        re.search("WindowGroupLimit.*, 1, Partial", shuffle_input)
        and "struct(" not in plan
    )


@pytest.mark.parametrize("job", [shaping.rename_and_recode, quality.stats_total_check])
def test_row_level_jobs_do_not_shuffle(spark, small_dir, job):
    assert not re.search("Exchange|Python", get_physical_plan(job(spark, small_dir)))
