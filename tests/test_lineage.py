import random

import pytest

from keyloom import KeyedTable
from keyloom.operators.lineage import trace_roots
from tests.support import assert_rows, create_df


def walk_to_root(parents: dict, start: int) -> tuple:
    visited, node = [], start
    while parents[node] in parents:
        if node in visited:
            return start, None, None, True
        visited.append(node)
        node = parents[node]
    return start, node, len(visited), False


def make_parent_graph() -> dict:
    rng = random.Random(4)
    chain = {n: n - 1 for n in range(70)}
    cycle_with_tail = {100 + n: 100 + (n + 1) % 5 for n in range(5)} | {
        105: 100,
        106: 105,
        107: 107,
    }
    forest = {n: rng.choice([None, 999, *range(200, 230)]) for n in range(200, 260)}
    return chain | cycle_with_tail | forest


@pytest.mark.parametrize("parents", [make_parent_graph(), {1: 2, 2: 1}, {1: None}, {}])
def test_trace_roots_matches_iterative_traversal(spark, parents):
    table = KeyedTable(create_df(spark, "id int, parent int", parents.items()), "id")
    assert_rows(
        trace_roots(table, "parent"),
        [walk_to_root(parents, start) for start in parents],
    )
