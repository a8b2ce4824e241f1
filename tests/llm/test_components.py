import random

from tallymart.llm.components import connected_components
from tallymart.workspace import WorkingTables
from tests.llm.corpus import smallest_reachable
from tests.support import create_df, rows


def test_maps_nodes_to_component_minimum_for_chains_hubs_and_self_loops(spark):
    chain = random.Random(1).sample(range(-20, 40), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    expected = smallest_reachable({node for edge in edges for node in edge}, edges)
    with WorkingTables() as working_tables:
        actual = rows(
            connected_components(
                create_df(spark, "a bigint, b bigint", *edges), working_tables
            )
        )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
