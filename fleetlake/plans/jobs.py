"""Running independent Spark jobs of one plan at the same time.

Writes of separate outputs (five feed tables, a quarantine, date-partitioned copies)
do not depend on each other. Submitting them from a few driver threads lets Spark's
scheduler run their tasks side by side, so a small output does not leave the cluster
idle while it finishes. The first failure is raised after all submitted jobs end.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor


def run_all(actions: Sequence[Callable[[], object]], max_workers: int = 5) -> list[object]:
    """Run every action (each one submits Spark jobs) concurrently; return their results in order."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return [f.result() for f in futures]
