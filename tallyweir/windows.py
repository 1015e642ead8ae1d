"""Duration parsing and event-time window specifications."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

DEFAULT_WINDOW_MS = 20 * SECOND_MS
DEFAULT_RETENTION_MS = DAY_MS
MAX_WINDOW_MS = 365 * DAY_MS

# Supported duration units, in milliseconds. A number without a unit is milliseconds.
_UNITS = {
    **dict.fromkeys(("", "ms", "millisecond", "milliseconds"), 1),
    **dict.fromkeys(("s", "second", "seconds"), SECOND_MS),
    **dict.fromkeys(("m", "minute", "minutes"), MINUTE_MS),
    **dict.fromkeys(("h", "hour", "hours"), HOUR_MS),
    **dict.fromkeys(("d", "day", "days"), DAY_MS),
}
_DURATION = re.compile(r" *([0-9]+) *([a-z]*) *")


def parse_duration(text: str) -> int:
    """Parse a duration such as ``20 seconds``, ``1h`` or ``1500`` into milliseconds."""
    match = _DURATION.fullmatch(text)
    if match is None or match[2] not in _UNITS:
        raise ValueError(
            f"{text!r} is not a duration like '20 seconds', '1h' or '1500'"
        )
    return int(match[1]) * _UNITS[match[2]]


@dataclass(frozen=True)
class WindowSpec:
    """Half-open windows of ``size_ms`` that start every ``step_ms``, aligned to the Unix epoch.

    ``grace_ms`` is the allowed lateness after the window end, for jobs that drop late records.
    By default a window closes 24 hours after its start.
    """

    size_ms: int = DEFAULT_WINDOW_MS
    step_ms: int = DEFAULT_WINDOW_MS
    grace_ms: int | None = None

    def __post_init__(self) -> None:
        if self.size_ms <= 0 or self.step_ms <= 0:
            raise ValueError("window size and step must be positive")
        if self.step_ms > self.size_ms:
            raise ValueError("window step must not exceed the window size")
        if self.size_ms > MAX_WINDOW_MS:
            raise ValueError("window size must not exceed 365 days")
        if self.grace_ms is not None and self.grace_ms < 0:
            raise ValueError("grace period must not be negative")

    @classmethod
    def parse(
        cls, size: str | None = None, step: str | None = None, grace: str | None = None
    ) -> WindowSpec:
        """Build a spec from duration strings. Size and step each default to 20 seconds."""
        return cls(
            DEFAULT_WINDOW_MS if size is None else parse_duration(size),
            DEFAULT_WINDOW_MS if step is None else parse_duration(step),
            None if grace is None else parse_duration(grace),
        )

    @classmethod
    def tumbling(cls, size_ms: int) -> WindowSpec:
        """Build a spec for contiguous, non-overlapping windows."""
        return cls(size_ms, size_ms)

    @property
    def is_tumbling(self) -> bool:
        return self.size_ms == self.step_ms

    @property
    def pane_ms(self) -> int:
        """The largest pane size that never crosses a window boundary."""
        return math.gcd(self.size_ms, self.step_ms)

    @property
    def retention_ms(self) -> int:
        """Time from a window's start until it closes."""
        if self.grace_ms is None:
            return max(self.size_ms, DEFAULT_RETENTION_MS)
        return self.size_ms + self.grace_ms


DEFAULT_WINDOW = WindowSpec()
