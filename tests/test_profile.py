"""Test table statistics and histogram summaries against hand-computed results."""

import pytest

from tallymart.operators.histograms import build_histograms, add_summary_statistics
from tests.support import create_df, rows


def test_median_and_mode_ties_resolve_to_lower_label(spark):
    votes_df = create_df(
        spark,
        "id int, score int, votes bigint",
        (1, 1, 5),
        (1, 3, 5),
        (2, 3, 2**60 + 1),
    )
    summary_df = add_summary_statistics(
        build_histograms(votes_df, ["id"], "score", "votes", [1, 2, 3]), [1, 2, 3]
    )
    assert rows(summary_df.select("id", "mean", "stddev", "median", "mode")) == [
        (1, 2.0, 1.0, 1, 1),
        (2, 3.0, 0.0, 3, 3),
    ]
