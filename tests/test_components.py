from crease.operators.components import components_by_shared_value, connected_components


def labels(df):
    return {r.node: r.label for r in df.collect()}


def test_long_chain_and_star_and_loop(spark):
    chain = [(i, i + 1) for i in range(100, 700)]
    star = [(5000, i) for i in range(1000, 1300)]
    edges = spark.createDataFrame(chain + star + [(7, 7), (7, None), (3, 4), (4, 3)], "a long, b long")
    got = labels(connected_components(edges, "a", "b"))
    assert all(got[i] == 100 for i in range(100, 701))
    assert all(got[i] == 1000 for i in [5000, *range(1000, 1300)])
    assert (got[7], got[3], got[4]) == (7, 3, 3) and len(got) == 601 + 301 + 3


def test_nodes_linked_by_shared_values(spark):
    chain = [(f"p{i:03}", f"n{i // 2 + i % 2 * j}") for i in range(300) for j in (0, 1)]
    rows = spark.createDataFrame(chain + [("x", "only"), ("y", None)], "node string, value string")
    got = labels(components_by_shared_value(rows, "node", "value"))
    assert {got[f"p{i:03}"] for i in range(300)} == {"p000"} and got["x"] == "x" and "y" not in got


def test_no_links(spark):
    assert labels(connected_components(spark.createDataFrame([], "a long, b long"), "a", "b")) == {}
