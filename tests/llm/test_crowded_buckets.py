"""Groups of near fingerprints are the same however small the parts are in which crowded buckets are searched."""

from __future__ import annotations

import numpy as np
import pytest

from roadlens.llm import simhash
from roadlens.operators.graph import merged_nodes


@pytest.mark.parametrize("crowd", [1, 8, 4096])
def test_crowds_are_cut_without_losing_links(spark, monkeypatch, crowd):
    """Made-up crowds around three fingerprints, whose members differ from them in up to ten bits."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = np.random.default_rng(11)
    prints = []
    for centre in rng.integers(0, 2**63, 3):
        for _ in range(120):
            changed = rng.choice(64, rng.integers(0, 11), replace=False)
            prints.append(int(centre) ^ sum(1 << int(b) for b in changed))
    prints = sorted({p - 2**64 if p >> 63 else p for p in prints})
    found = merged_nodes(simhash.linked_groups(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4),
                         "fingerprint", "link").collect()
    bits = np.array(prints).view(np.uint64)
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    label = np.arange(len(prints))
    while (new := np.where(near, label, len(prints)).min(axis=1)).tolist() != label.tolist():
        label = new
    expected = {p: prints[i] for p, i, row in zip(prints, label, near) if row.sum() > 1}
    assert {r.fingerprint: r.component for r in found} == expected and len(set(expected.values())) == 3
