"""Concurrency and rate limiting for slow service calls within a task."""

import math
import threading
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from itertools import islice


class TokenBucket:
    """A token bucket that refills at `refill_rate` tokens per second and holds up to `burst_s` seconds' worth.

    The bucket starts empty, so a restarted task gets no extra quota.
    """

    def __init__(self, refill_rate: float, burst_s: float, now: float) -> None:
        self._per_second = refill_rate
        self._capacity = refill_rate * burst_s
        self._empty_at = now

    def ready_at(self, tokens: float) -> float:
        """Return the time at which the requested tokens will be available."""
        return self._empty_at + tokens / self._per_second

    def take(self, tokens: float, now: float) -> None:
        """Consume tokens that are already available. A request may wait for more than the capacity, but drains the bucket."""
        available = min(
            (now - self._empty_at) * self._per_second, max(self._capacity, tokens)
        )
        self._empty_at = now - (available - tokens) / self._per_second


class RateLimiter:
    """Limits calls and characters per second across a task's threads. A rate of None means unlimited."""

    def __init__(
        self,
        calls_per_s: float | None = None,
        chars_per_s: float | None = None,
        burst_s: float = 0,
    ) -> None:
        limits = [(calls_per_s, lambda text: 1), (chars_per_s, len)]
        self._buckets = [
            (TokenBucket(rate, burst_s, time.monotonic()), cost_fn)
            for rate, cost_fn in limits
            if rate
        ]
        self._paused_until = -math.inf
        self._turn = threading.Lock()
        self._pausing = threading.Lock()

    def admit(self, text: str) -> None:
        """Block until `text` can be sent. The lock is held while waiting, so short texts cannot starve a long one."""
        with self._turn:
            ready_at = max(
                (bucket.ready_at(cost_fn(text)) for bucket, cost_fn in self._buckets),
                default=-math.inf,
            )
            while (now := time.monotonic()) < (
                resume_at := max(ready_at, self._paused_until)
            ):
                time.sleep(resume_at - now)
            for bucket, cost_fn in self._buckets:
                bucket.take(cost_fn(text), now)

    def pause(self, seconds: float) -> None:
        """Make all threads back off after the service rejects a request."""
        with self._pausing:
            self._paused_until = max(self._paused_until, time.monotonic() + seconds)


def map_concurrently[Item, Result](
    func: Callable[[Item], Result], items: Iterable[Item], in_flight: int
) -> Iterator[tuple[int, Result]]:
    """Yield (index, result) pairs in completion order, running up to `in_flight` calls concurrently.

    A slow call does not block the others. After a call raises, no new calls are submitted; results from running calls
    are still yielded, then the error is re-raised.
    """
    if in_flight == 1:
        yield from enumerate(map(func, items))
        return
    pending = enumerate(items)
    running = {}
    error = None
    with ThreadPoolExecutor(in_flight) as pool:
        while True:
            free_slots = 0 if error else in_flight - len(running)
            running |= {
                pool.submit(func, item): index
                for index, item in islice(pending, free_slots)
            }
            if not running:
                break
            for future in wait(running, return_when=FIRST_COMPLETED).done:
                index, error = running.pop(future), error or future.exception()
                if not future.exception():
                    yield index, future.result()
    if error:
        raise error
