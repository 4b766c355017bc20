"""Components of nodes that share buckets."""

from sightline.llm import components


def test_a_group_that_meets_in_many_buckets_has_one_link_a_node(spark, monkeypatch):
    rows = [(bucket, node) for bucket in range(20) for node in range(10, 40)]
    rows += [(100, 39), (100, 50), (101, 50), (101, 5), (102, 60), (102, 61), (103, 70)]
    linked, inner = [], components.connected_components
    monkeypatch.setattr(components, "connected_components", lambda links: linked.append(links.distinct().count()) or inner(links))
    found = {r.node: r.component for r in components.bucket_components(spark.createDataFrame(rows, "bucket long, node long")).collect()}
    assert found == {n: 5 for n in [*range(10, 40), 50, 5]} | {60: 60, 61: 60, 70: 70}
    assert sum(linked) <= 2 * len(found)
