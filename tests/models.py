"""Fake models that inject failures into the scoring job tests."""

import uuid
from collections import Counter
from pathlib import Path

from terroir.operators.models import CallPolicy, RateLimitError

NO_BACKOFF_POLICY = CallPolicy(first_wait_s=0)


def make_flaky_model(
    response, rate_limited_calls: int = 0, call_log: Path | None = None
):
    """Return a factory for a model that fails on texts containing `panne`.

    For any other text, the first `rate_limited_calls` calls raise `RateLimitError`.
    """

    def model_factory():
        call_counts = Counter()

        def model(text: str):
            if call_log:
                (call_log / uuid.uuid4().hex).write_text(text, encoding="utf-8")
            call_counts[text] += 1
            if "panne" in text:
                raise ConnectionError("no route")
            if call_counts[text] <= rate_limited_calls:
                raise RateLimitError("slow down")
            return response

        return model

    return model_factory


def make_interrupted_model(max_calls: int, response, call_log: Path):
    """Return a factory for a model that interrupts its task after `max_calls` calls, counted across task attempts."""

    def model(text: str):
        if len(list(call_log.iterdir())) >= max_calls:
            raise KeyboardInterrupt
        (call_log / uuid.uuid4().hex).write_text(text, encoding="utf-8")
        return response

    return lambda: model


def make_constant_model(response):
    """Return a factory for a model that always returns `response`."""
    return lambda: lambda _: response


def read_sent_texts(call_log: Path) -> list[str]:
    return sorted(path.read_text(encoding="utf-8") for path in call_log.iterdir())
