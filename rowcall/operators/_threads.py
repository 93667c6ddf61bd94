"""Calls of one task side by side, with their results in order."""

from __future__ import annotations

import itertools
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor

# Work that takes less than QUICK_S goes to the threads in groups: handing it over one by one costs as much as doing it.
QUICK_S = 0.004
GROUP = 16


def side_by_side(work: Callable, items: Iterable, threads: int, ahead: int, grouped: bool = True) -> Iterator:
    """``work(item)`` for each item, in order, on ``threads`` threads that are at most ``ahead`` handovers ahead.

    Slow work is handed over item by item, so all threads share it even when
    there is little.
    """

    def work_off(group: list) -> tuple[list, float]:
        start = time.monotonic()
        return [work(item) for item in group], (time.monotonic() - start) / len(group)

    items, pending, size = iter(items), deque(), 1
    executor = ThreadPoolExecutor(threads, thread_name_prefix="rowcall-http")
    try:
        while group := list(itertools.islice(items, size)):
            pending.append(executor.submit(work_off, group))
            if len(pending) >= ahead:
                results, took = pending.popleft().result()
                size = GROUP if grouped and took < QUICK_S else 1
                yield from results
        while pending:
            yield from pending.popleft().result()[0]
    finally:
        executor.shutdown(wait=True, cancel_futures=True)
