"""Running a group of streaming queries as one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.streaming import StreamingQuery


def await_all(queries: Sequence[StreamingQuery], poll_seconds: float = 0.5,
              stop_when_any_stops: bool = False) -> None:
    """Wait on this job's own queries (not the whole session's).

    If one query fails, the others are stopped and its error is raised. With
    ``stop_when_any_stops`` the job ends as soon as any one query stops (the landing
    job's contract for unbounded sources); otherwise it waits for every query, which is
    how bounded (``availableNow``) runs drain.
    """
    try:
        while True:
            active = [q for q in queries if q.isActive]
            failed = [q for q in queries if not q.isActive and q.exception() is not None]
            if failed:
                raise failed[0].exception()
            if not active or (stop_when_any_stops and len(active) < len(queries)):
                return
            active[0].awaitTermination(poll_seconds)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
