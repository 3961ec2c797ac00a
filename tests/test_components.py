"""Fund identity components agree with a union-find over the same pairs."""

from __future__ import annotations

from pooltrack.operators.components import id_components
from pooltrack.plans.identity import fund_components, fund_pairs
from pooltrack.sources.tables import read_table


def union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, n in pairs:
        if i is not None:
            find(("id", i))
        if i is not None and n is not None:
            parent[find(("id", i))] = find(("name", n))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return groups


def test_components_match_union_find(spark, odd):
    c, p = read_table(spark, odd, "contributions"), read_table(spark, odd, "projects")
    pairs = [(r["id"], r["name"]) for r in fund_pairs(c, p).collect()]
    expected = {}
    for members in union_find(pairs).values():
        ids = sorted(v for k, v in members if k == "id")
        names = sorted(v for k, v in members if k == "name")
        for i in ids:
            expected[i] = (ids[0], ids, names)
    got = {r["fund_id"]: (r["component"], r["ids"], r["names"]) for r in fund_components(c, p).collect()}
    assert got == expected


def test_chain_of_shared_names_is_one_component(spark):
    # Made-up rows: ids 3-2-1 linked through two names, 9 alone.
    rows = [(3, "A"), (2, "A"), (2, " B "), (1, "B"), (9, None)]
    df = spark.createDataFrame(rows, "fund_id bigint, fund_name string")
    got = {r["fund_id"]: (r["component"], r["ids"], r["names"]) for r in fund_components(df, df.limit(0)).collect()}
    assert got == {1: (1, [1, 2, 3], ["A", "B"]), 2: (1, [1, 2, 3], ["A", "B"]),
                   3: (1, [1, 2, 3], ["A", "B"]), 9: (9, [9], [])}


def test_a_long_chain_is_one_component(spark):
    pairs = [(i, f"n{i + step}") for i in range(250) for step in (0, 1)]
    edges = spark.createDataFrame(pairs, "id bigint, name string")
    assert {r.component for r in id_components(edges, edges.select("id")).collect()} == {0}
