"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from pampaclima.llm.components import components


def smallest_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for node in sorted(near):
        todo = [node]
        while todo:
            n = todo.pop()
            if n not in found:
                found[n] = node
                todo.extend(near[n])
    return found


@pytest.fixture(params=["true", "false"])
def merged_partitions(spark, request):
    """Small links in one partition, as Spark merges them, or spread over many."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


@pytest.mark.parametrize("block", [40, 1 << 20])
def test_chains_stars_and_random_links(spark, block, merged_partitions):
    rng = random.Random(3)
    chain = list(range(0, 120))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:], strict=False))
    links += [(1000, 1000 + i) for i in range(1, 60)]
    links += [(rng.randrange(2000, 2150), rng.randrange(2150, 2300)) for _ in range(120)]
    links += [(1001, 1000), (1001, 1000)]
    found = components(spark.createDataFrame(links, "a long, b long"), block).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reachable(links)


def test_no_links_and_links_with_itself_give_nothing(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert components(spark.createDataFrame([(5, 5), (None, 3)], "a long, b long")).count() == 0
