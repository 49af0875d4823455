"""Retrying a single call, so that one failure does not repeat a whole task's calls."""

import time
from collections.abc import Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class RetryPolicy:
    """Iterates over the attempt numbers, from 1, and pauses before each but the first."""

    attempts: int = 4
    pause_seconds: float = 3.0

    def __post_init__(self) -> None:
        if self.attempts < 1:
            raise ValueError("a call needs at least one attempt")

    def __iter__(self) -> Iterator[int]:
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.pause_seconds)
            yield attempt
