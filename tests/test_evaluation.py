"""Comparisons of learners and searches on small made-up scores and logs."""

from __future__ import annotations

import numpy as np
import pytest

from foldwise.operators.grids import  union
from foldwise.sources.text import LabelledText, load_labelled


@pytest.fixture(scope="module")
def scored():
    rng = np.random.default_rng(4)
    groups = ["hot"] * 700 + ["small"] * 40 + ["one label"] * 9
    return [(g, float(rng.integers(0, 60)) if i % 3 else float(rng.normal()), int(g != "one label" and rng.random() < 0.4))
            for i, g in enumerate(groups)]


@pytest.mark.parametrize("lines,spec,want", [
    (["3 0.5 -1 ", "4 1e-05 2 "], (" ", False, 0), [(3.0, [0.5, -1.0]), (4.0, [1e-05, 2.0])]),
    (["a,month,b.c,y", "1, aug,2,0.25", "1, aug,2,0.25"], (",", True, -1), [(0.25, [1.0, 2.0])] * 2),
])
def test_one_loader_reads_every_format(spark, tmp_path, lines, spec, want):
    path = tmp_path / "data.txt"
    path.write_text("\n".join(lines) + "\n")
    got = load_labelled(spark, LabelledText("set", str(path), *spec)).collect()
    assert sorted((r.label, r.features) for r in got) == want and {r.data_set for r in got} == {"set"}
