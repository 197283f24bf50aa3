"""Settings shared by the batch and streaming jobs."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta


def to_millis(duration: timedelta) -> int:
    """Convert a duration to whole milliseconds."""
    return duration // timedelta(milliseconds=1)


@dataclass(frozen=True)
class Windows:
    """Sliding event-time windows. Window number ``w`` covers ``[w * slide, w * slide + size)``."""

    size: timedelta = timedelta(minutes=30)
    slide: timedelta = timedelta(minutes=1)

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.size_ms:
            raise ValueError(
                "the slide must be at least 1 ms and at most the window size"
            )

    @property
    def size_ms(self) -> int:
        return to_millis(self.size)

    @property
    def slide_ms(self) -> int:
        return to_millis(self.slide)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that can contain the same timestamp."""
        return math.ceil(self.size_ms / self.slide_ms)

    def first_ending_after(self, epoch_ms: int) -> int:
        """Return the number of the earliest window that ends after ``epoch_ms``."""
        return (epoch_ms - self.size_ms) // self.slide_ms + 1


@dataclass(frozen=True)
class Lateness:
    """Lateness thresholds that control when windows are published and when they become final.

    Both are measured against the event clock, the maximum event time seen so far. A window is *due*
    once the clock is ``out_of_order`` past its end, and *expired* a further ``allowed`` later.
    """

    out_of_order: timedelta = timedelta(minutes=5)
    allowed: timedelta = timedelta(minutes=5)

    def __post_init__(self) -> None:
        if min(self.out_of_order, self.allowed) < timedelta(0):
            raise ValueError("lateness bounds cannot be negative")

    @property
    def due_after_ms(self) -> int:
        return to_millis(self.out_of_order)

    @property
    def expired_after_ms(self) -> int:
        return to_millis(self.out_of_order + self.allowed)


@dataclass(frozen=True)
class JobSettings:
    """Percentile job configuration. Defaults to p95 over 30-minute windows sliding every minute."""

    windows: Windows = Windows()
    lateness: Lateness = Lateness()
    fraction: float = 0.95

    def __post_init__(self) -> None:
        if not 0 <= self.fraction <= 1:
            raise ValueError("the fraction must lie between 0 and 1")

    @property
    def tick_ms(self) -> int:
        """The coarsest clock resolution that determines exactly which windows are due or expired."""
        return math.gcd(
            self.windows.size_ms,
            self.windows.slide_ms,
            self.lateness.due_after_ms,
            self.lateness.expired_after_ms,
        )

    def first_pending(self, clock_ms: int) -> int:
        """Return the number of the earliest window that is not yet due at ``clock_ms``."""
        return self.windows.first_ending_after(clock_ms - self.lateness.due_after_ms)

    def first_live(self, clock_ms: int) -> int:
        """Return the number of the earliest window that has not expired at ``clock_ms``."""
        return self.windows.first_ending_after(
            clock_ms - self.lateness.expired_after_ms
        )
