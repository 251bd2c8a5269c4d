"""Thresholds, limits and weights of the capacity decisions.

Everything the decision jobs depend on is an explicit argument with a default,
never process environment.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Thresholds:
    """Service-level targets and resource bounds.

    target_response_ms: response time goal R (ms).
    min_usage / max_usage: healthy cpu and memory usage band (percent).
    max_pods: replica cap.
    max_resource: cap for candidate cpu (millicores) and memory (MiB).
    step: resource step of candidate grids (millicores / MiB).
    window: half-width (in steps) of the nearby-candidate grid.
    default_cpu / default_memory / default_pods: setting assumed when a poll lacks one.
    """

    target_response_ms: float = 500.0
    min_usage: float = 40.0
    max_usage: float = 80.0
    max_pods: int = 5
    max_resource: int = 700
    step: int = 50
    window: int = 2
    default_cpu: int = 400
    default_memory: int = 400
    default_pods: int = 1

    @property
    def avg_usage(self) -> float:
        return (self.min_usage + self.max_usage) / 2.0


# Criteria weights of the ranking, in criteria order
# [response time, cpu %, memory %, cpu limit, memory limit, pods]:
# 't' favours response time, 'r' favours resources, 'default' is balanced.
WEIGHT_PRESETS: dict[str, list[float]] = {
    "default": [0.5, 0.1, 0.1, 0.1, 0.1, 0.1],
    "t": [0.9, 0.02, 0.02, 0.02, 0.02, 0.02],
    "r": [0.1, 0.18, 0.18, 0.18, 0.18, 0.18],
}

# Criteria of the ranking: (column, True when larger is better).
CRITERIA: list[tuple[str, bool]] = [
    ("pred_response_ms", False),
    ("pred_cpu_pct", True),
    ("pred_memory_pct", True),
    ("cpu", False),
    ("memory", False),
    ("pods", False),
]


@dataclass(frozen=True)
class GridPlan:
    """Benchmark plan parameters: n settings per axis from the request upwards."""

    step: int = 50
    expressions: int = 3
    loads: tuple[float, ...] = field(default=(10.0, 20.0))
    invert: bool = False
