"""Run independent Spark actions from several driver threads.

Each write of a batch or of a derived table is its own Spark job; the jobs
share no output, so submitting them together lets the scheduler overlap
them instead of leaving the cluster idle between small jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_all(actions: list[Callable[[], object]], max_parallel: int = 8) -> list[object]:
    """Run the callables concurrently; re-raise the first failure after all have finished."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        results, error = [], None
        for f in futures:
            try:
                results.append(f.result())
            except BaseException as exc:
                error = error or exc
                results.append(None)
    if error is not None:
        raise error
    return results
