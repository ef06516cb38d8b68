"""Search grids put together from parts. A grid is a list of settings, and its order numbers them."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product as pairs_of

Grid = list[dict]


def setting(name: str, values: Iterable) -> Grid:
    """One entry per value, for instance of a range."""
    return [{name: v} for v in values]


def product(*grids: Grid) -> Grid:
    """Every combination of an entry of each grid; the last grid changes fastest."""
    return [{k: v for part in parts for k, v in part.items()} for parts in pairs_of(*grids)]


def union(*grids: Grid) -> Grid:
    """All entries, one grid after the other."""
    return [entry for grid in grids for entry in grid]
