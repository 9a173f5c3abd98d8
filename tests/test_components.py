import random

from queueframe.operators.components import component_labels
from queueframe.operators.orders import connected_components


def test_long_chain_with_shuffled_names_is_one_component(spark):
    names = list(range(1000))
    random.Random(3).shuffle(names)
    links = spark.createDataFrame(list(zip(names, names[1:])), "a int, b int")
    assert {r.component for r in component_labels(links).collect()} == {0}
    assert component_labels(links).count() == 1000


def test_random_graph_matches_union_find(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(400, 400), (None, 7), (7, None)]
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            lo, hi = sorted((find(a), find(b)))
            root[hi] = lo
    got = {r.node: r.component for r in component_labels(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {x: find(x) for x in root}


def test_no_links(spark):
    assert component_labels(spark.createDataFrame([], "a int, b int")).count() == 0


def test_shared_values_form_components_with_sizes(spark):
    rows = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3)]
    out = connected_components(spark.createDataFrame(rows, "account string, orderId int"), "account", "orderId")
    assert {tuple(r) for r in out.collect()} == {("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)}
