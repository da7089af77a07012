"""Connected components of long chains and small groups."""

from finguard.functions.components import connected_components


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 60), (60, 55)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    roots = {r.node: r.root for r in found}
    assert roots == {**dict.fromkeys(range(1, 31), 0), 60: 50, 55: 50}
