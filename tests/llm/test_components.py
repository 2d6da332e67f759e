"""Connected components against a plain search."""

from __future__ import annotations

import numpy as np

from tessera.llm import components


def test_components_of_random_edges_in_small_rounds(spark, monkeypatch):
    rounds, write = [], components.write_and_read
    monkeypatch.setattr(components, "write_and_read", lambda frame, path: rounds.append(frame) or write(frame, path))
    edges = [tuple(map(int, pair)) for pair in np.random.default_rng(4).integers(0, 60, (45, 2))]
    least = {node: node for a, b in edges if a != b for node in (a, b)}
    for _ in least:
        for a, b in edges:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(least.items())
    # Plans that name a round's edges again and again take up the driver's memory.
    reads = [frame._jdf.queryExecution().analyzed().toString().count("Relation [") for frame in rounds[1:]]
    assert reads and max(reads) <= 4
