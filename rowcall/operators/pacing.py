"""A limit on calls per second that holds over all tasks together.

Tasks can't ask each other how many calls they have made.  Instead every second
of UTC has its starts dealt out beforehand: of the calls that a key (an
endpoint, a tenant) may start in it, each task owns a fixed share, worked out
from the second and the task's number alone.  A task that is late, restarted or
alone with its work keeps to its share, so the sum never exceeds the limit.
Machines' clocks must agree.
"""

from __future__ import annotations

import threading
import time
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SHARE = "__share__"
_TURN = "__turn__"
#: Part of a second at its end in which nothing starts, as a call might slip into the next one.
QUIET_S = 0.03


class RateLimit(NamedTuple):
    """At most ``per_second`` calls of each value of ``key`` start in a second, dealt over ``shares`` tasks at most."""

    per_second: int
    key: str
    shares: int

    def allowed(self, second: int, share: int) -> int:
        """How many calls a share may start in ``second``; over all shares they add up to ``per_second``."""
        first, end = second * self.per_second, (second + 1) * self.per_second
        return (end - 1 - share) // self.shares - (first - 1 - share) // self.shares


def rate_limited(df: DataFrame, by: str, key: str, per_second: int, tasks: int, distinct: bool = False) -> tuple[DataFrame, RateLimit]:
    """Lay out requests for calls under a rate limit: one share of the rows for each of ``tasks`` tasks.

    Rows are dealt by a hash of the id column ``by``, so that a key with many
    requests uses all tasks.  Within a task the keys take turns: one with few
    requests doesn't wait for one with many.  ``distinct`` keeps one row of
    each id.  All in one shuffle.  Take no more tasks than run at once: shares
    of tasks that wait for a core stay unused.
    """
    dealt = df.withColumn(_SHARE, F.pmod(F.xxhash64(by), F.lit(tasks)).cast("int")).repartitionById(tasks, F.col(_SHARE))
    if distinct:
        dealt = dealt.dropDuplicates([_SHARE, by])
    turn = F.row_number().over(Window.partitionBy(_SHARE, key).orderBy(by))
    return dealt.withColumn(_TURN, turn).sortWithinPartitions(_TURN).drop(_TURN, _SHARE), RateLimit(per_second, key, tasks)


class Gate:
    """Holds back one task's calls until the limit lets them start; shared by its threads."""

    def __init__(self, limit: RateLimit, share: int) -> None:
        if share >= limit.shares:
            raise ValueError(f"the rate limit is dealt over {limit.shares} tasks, but there are more")
        self.limit = limit
        self.share = share
        self.started: dict = {}  # by key: the last second with a start, and the starts in it
        self.lock = threading.Lock()
        # An attempt of this task that failed may have made calls in the second that runs.
        self.first = int(time.time()) + 1

    def pass_through(self, key) -> float:
        """Wait until a call of ``key`` may start; returns that moment."""
        while True:
            with self.lock:
                now = time.time()
                second = int(now)
                last, starts = self.started.get(key, (0, 0))
                starts = starts if last == second else 0
                if last <= second >= self.first and now - second < 1 - QUIET_S and starts < self.limit.allowed(second, self.share):
                    self.started[key] = (second, starts + 1)
                    return now
            time.sleep(second + 1.001 - now)
