"""Keep-alive and retry backoff settings for collector connections."""

from __future__ import annotations

from dataclasses import astuple, dataclass

# Deployment environments for a collector; the first is the default.
ENVIRONMENTS = ("local", "dev", "staging", "prod")


@dataclass(frozen=True)
class ConnectionPolicy:
    """Ping and backoff durations in seconds, used by collectors and checked by the audits."""

    ping_interval_s: float = 20.0
    ping_timeout_s: float = 20.0
    first_delay_s: float = 1.0
    longest_delay_s: float = 60.0

    def __post_init__(self) -> None:
        if min(astuple(self)) <= 0:
            raise ValueError(f"all durations must be positive: {self}")

    @property
    def keep_alive_s(self) -> float:
        """The maximum time needed to detect a dead connection."""
        return self.ping_interval_s + self.ping_timeout_s
