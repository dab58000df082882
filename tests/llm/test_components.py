"""Test join-based connected components against a set-merging reference implementation."""

import os
import random
from itertools import combinations, pairwise
from urllib.parse import urlparse

from daymark.llm.components import connected_components
from daymark.scratch import ScratchSpace
from tests.llm.corpus import reference_connected_components


def test_handles_paths_stars_cliques_and_duplicate_edges(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(range(40)),
        *pairwise(rng.sample(range(100, 140), 40)),
        *combinations(range(-9, -1), 2),
    ]
    edges += [(299, leaf) for leaf in range(200, 260)] * 2 + [(7, 7), (500, 500)]
    with ScratchSpace(spark, "test") as scratch:
        edges_df = scratch.keep(
            spark.createDataFrame(edges, "one bigint, other bigint")
        )
        actual = dict(connected_components(edges_df, scratch).collect())
        files = edges_df.inputFiles()
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge} - {500}, edges[:-1]
    )
    assert files and not any(os.path.exists(urlparse(file).path) for file in files)
