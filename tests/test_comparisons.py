"""Comparisons of runs, settings and scaling rules against their SQL, and the choice of efficient settings by hand."""

from __future__ import annotations

import pandas as pd
import pytest

from capsight.plans import datasets


def test_unbeaten_settings():
    rows = pd.DataFrame(
        [(100, 100, 1, 50.0), (100, 100, 1, 50.0), (100, 200, 1, 50.0), (200, 100, 1, 40.0), (200, 50, 1, 45.0), (300, 300, 1, 40.0)],
        columns=["cpu", "memory", "pods", "response_ms"],
    )
    assert datasets._unbeaten(rows).index.tolist() == [0, 1, 3, 4]
