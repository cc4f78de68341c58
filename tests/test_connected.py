"""Roots of linked nodes: settled nodes are set aside, and long chains still end at one root."""

from rosterkit.operators import people


def test_links_that_hang_by_one_end_are_settled_at_once(spark):
    star = [(f"p{k}", "e1") for k in range(5)]
    leaves, rest = people.split_leaves(spark.createDataFrame([*star, ("v2", "e2"), ("v2", "e3")], "a string, b string"))
    assert sorted(map(tuple, leaves.collect())) == star
    assert sorted(map(tuple, rest.collect())) == [("v2", "e2"), ("v2", "e3")]


def test_everyone_on_a_long_chain_gets_its_smallest_node(spark):
    chain = [f"n{(k * 37) % 101:03d}" for k in range(101)]
    links = [*zip(chain, chain[1:]), ("x2", "x1"), ("x3", "x1"), ("alone", None), ("self", "self")]
    roots = dict(map(tuple, people.connected(spark.createDataFrame(links, "a string, b string")).collect()))
    assert roots == {**dict.fromkeys(chain, "n000"), "x1": "x1", "x2": "x1", "x3": "x1", "alone": "alone", "self": "self"}
