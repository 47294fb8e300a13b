"""Tests for concurrent calls and rate limiting. The models are stubs that simulate latency."""

import threading
import time
from types import SimpleNamespace

import pytest

from terroir.operators import pacing
from terroir.operators.models import CallPolicy, RateLimitError, run_inference
from terroir.operators.pacing import RateLimiter, map_concurrently
from tests.support import records


@pytest.fixture
def clock(monkeypatch):
    """Return a fake clock that advances only when sleep() is called."""
    state = SimpleNamespace(now=0.0)
    state.monotonic = lambda: state.now
    state.sleep = lambda seconds: setattr(state, "now", state.now + seconds)
    monkeypatch.setattr(pacing, "time", state)
    return state


def starts(clock, limiter: RateLimiter, texts: list[str]) -> list[float]:
    return [limiter.admit(text) or clock.now for text in texts]


def collect_call_times(
    spark, num_calls: int, latency_s: float, policy: CallPolicy
) -> list[float]:
    def slow_model(text: str) -> tuple:
        start_time = time.time()
        time.sleep(latency_s * (1 + int(text) % 2))
        return text, start_time

    texts = spark.range(num_calls).selectExpr("string(id) AS id")
    responses = records(
        run_inference(
            texts,
            "id",
            ["id"],
            lambda: slow_model,
            "struct<text: string, at: double>",
            policy,
        )
    )
    assert sorted(
        int(row["id"]) for row in responses if row["reply"]["text"] == row["id"]
    ) == list(range(num_calls))
    return sorted(row["reply"]["at"] for row in responses)


def test_token_bucket_starts_empty_and_is_capped_at_burst_size(clock):
    limiter = RateLimiter(calls_per_s=2, burst_s=1)
    assert starts(clock, limiter, ["a"] * 3) == [0.5, 1, 1.5]
    clock.now = 100
    assert starts(clock, limiter, ["a"] * 4) == [100, 100, 100.5, 101]


def test_stricter_rate_limit_applies(clock):
    assert starts(
        clock, RateLimiter(calls_per_s=1, chars_per_s=10), ["", "a" * 50, "a", "a" * 20]
    ) == [1, 6, 7, 9]


def test_retries_respect_rate_limit_and_retry_after(clock):
    errors = [RateLimitError(retry_after=30), RateLimitError()]
    attempt_times = []

    def flaky_model(text: str) -> str:
        attempt_times.append(clock.now)
        if errors:
            raise errors.pop(0)
        return text

    policy = CallPolicy(calls_per_s=1)
    assert policy.call(
        flaky_model, "a", policy.throttle(tasks=4)
    ) == "a" and attempt_times == [4, 34, 38]


def test_slow_call_does_not_block_other_calls():
    others_done = threading.Event()
    results = map_concurrently(
        lambda item: others_done.wait(10) if item == 0 else item, range(6), in_flight=2
    )
    assert [next(results) for _ in range(5)] == [(item, item) for item in range(1, 6)]
    others_done.set()
    assert list(results) == [(0, True)]


def test_concurrent_calls_increase_throughput(spark):
    times = collect_call_times(spark, 160, 0.1, CallPolicy(concurrency=1, in_flight=16))
    sequential_duration = 160 * 0.15
    assert times[-1] - times[0] < sequential_duration / 5
    assert all(later - earlier >= 0.1 for earlier, later in zip(times, times[16:]))


def test_rate_limit_holds_across_tasks(spark):
    times = collect_call_times(
        spark, 80, 0.05, CallPolicy(concurrency=4, in_flight=8, calls_per_s=40)
    )
    # Each task may have a call at either end of the one-second window, and a thread may record its start slightly late.
    assert all(
        sum(start <= call_time < start + 1 for call_time in times) <= 40 + 2 * 4
        for start in times
    )
    assert times[-1] - times[0] >= 1.7


@pytest.mark.parametrize(
    "name", ["tries", "concurrency", "in_flight", "calls_per_s", "chars_per_s"]
)
def test_rejects_zero_limits(name):
    with pytest.raises(ValueError):
        CallPolicy(**{name: 0})
