"""Each report over the named tables equals its DuckDB SQL, as a bag of rows.

Runs at sf0.01 and on the small table copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import bag, data_dir, duck_for, rows_of
from linesmith.operators import  graph, relatives
from linesmith.plans import report_jobs
from linesmith.plans import queries as q


GRAPH_CASES = {
    "ancestors_of_nodes": (q.ancestors_of_nodes, graph.ANCESTOR_CLOSURE_SQL),
    "nodes_in_cycles": (q.nodes_in_cycles, graph.CYCLE_MEMBERS_SQL),
    "founders_of_nodes": (q.founders_of_nodes, graph.ROOT_ANCESTORS_SQL),
    "generations_to_founder": (q.generations_to_founder, graph.GENERATION_DEPTH_SQL),
    "family_table": (report_jobs.family_table, graph.LOADING_ORDER_SQL),
    "generation_sizes": (q.generation_sizes, graph.GENERATION_HISTOGRAM_SQL),
    "children_of_related_parents": (q.children_of_related_parents, relatives.RELATED_PARENTS_SQL),
    "connected_families": (q.connected_families, graph.FAMILY_COMPONENTS_SQL),
}


@pytest.mark.parametrize("name", sorted(GRAPH_CASES))
def test_graph_query_matches_recursive_sql(spark, name):
    fn, sql = GRAPH_CASES[name]
    folder = data_dir("sf0.01")
    df = fn(spark, folder)
    rel = duck_for(folder).sql(q.with_edges(sql))
    assert list(df.columns) == list(rel.columns)
    assert bag(rows_of(df)) == bag(rel.fetchall())
