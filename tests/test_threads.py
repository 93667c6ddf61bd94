"""Calls side by side: order, and how work is handed to the threads."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor

from rowcall.operators._threads import side_by_side


def test_quick_work_is_handed_to_threads_in_groups(monkeypatch):
    handed = []
    submit = ThreadPoolExecutor.submit
    monkeypatch.setattr(ThreadPoolExecutor, "submit", lambda self, work, group: handed.append(len(group)) or submit(self, work, group))
    assert list(side_by_side(lambda x: x + 1, range(2000), 4, ahead=16)) == list(range(1, 2001))
    assert len(handed) < 1000
    handed.clear()
    assert list(side_by_side(lambda x: time.sleep(0.006) or x, range(60), 4, ahead=16)) == list(range(60))
    assert set(handed) == {1}
