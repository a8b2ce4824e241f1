import copy

import pytest

from tallymart.jobs.extracts import CATALOGUE, COUNT_HISTOGRAM
from tallymart.plans.spec import SpecError, parse_spec

VALID_SPEC = {
    "namespace": "shop",
    "sources": {
        "orders": {"path": "orders.csv"},
        "fixed": {"path": "hdfs://name/fixed.csv"},
    },
    "tables": {
        "orders": {"source": "orders", "key": "id"},
        "wide": {"pivot": "orders", "key": ["id"], "label": "kind", "value": "price"},
    },
}


def make_modified_spec(*key_path, to):
    document = copy.deepcopy(VALID_SPEC)
    section = document
    for key in key_path[:-1]:
        section = section[key]
    section[key_path[-1]] = to
    return document


@pytest.mark.parametrize(
    ("document", "complaint"),
    [
        (
            make_modified_spec("tables", "orders", "keys", to=["id"]),
            "Unknown keys in table orders",
        ),
        (
            make_modified_spec("tables", "orders", "source", to="gone"),
            "unknown sources",
        ),
        (make_modified_spec("tables", "orders", "keep", to="newest"), "keep must be"),
        (
            make_modified_spec("tables", "wide", "pivot", to="wide"),
            "not defined before",
        ),
        (
            make_modified_spec("tables", "wide", to={"pivot": "orders"}),
            "missing in table wide",
        ),
        (
            make_modified_spec("tables", "wide", to={"key": "id"}),
            "One of source, pivot and join",
        ),
        (make_modified_spec("sources", to=["orders.csv"]), "Expected keys and values"),
        (make_modified_spec("analyze", to=["gone"]), "analyze lists unknown tables"),
        (make_modified_spec("calendar", to={"name": "orders"}), "both called"),
        (make_modified_spec("calendar", to={"first_day": "2051-01-01"}), "calendar"),
        (
            make_modified_spec("descriptions", to={"orders": {"id": "misplaced"}}),
            "Unknown keys",
        ),
    ],
)
def test_invalid_spec_is_rejected_at_parse_time(document, complaint):
    with pytest.raises(SpecError, match=complaint):
        parse_spec(document)


def test_single_column_name_is_normalized_to_list():
    assert parse_spec(VALID_SPEC).tables["orders"].key == ["id"]


def test_only_relative_paths_are_resolved_against_base_dir():
    sources = parse_spec(VALID_SPEC).under("/data/").sources
    assert [source.path for source in sources.values()] == [
        "/data/orders.csv",
        "hdfs://name/fixed.csv",
    ]


def test_spec_subset_retains_table_dependencies():
    spec = CATALOGUE.only([COUNT_HISTOGRAM])
    assert (list(spec.sources), spec.table_names) == (
        ["anime_scores"],
        ["scores", COUNT_HISTOGRAM],
    )
    assert (spec.analyze, list(spec.descriptions)) == (["scores"], ["scores"])
