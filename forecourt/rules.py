"""Business rules for a run: the run timestamp, valid ranges for listings and quality gate thresholds."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

# The daily run starts at this hour, UTC.
RUN_HOUR = 6


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are interpreted as UTC, never as system local time."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


@dataclass(frozen=True)
class Rules:
    """Settings shared by every step of one run.

    The run time is captured once, so all rows in a run share the same audit timestamp and a rerun with the same
    ``run_time`` produces the same rows. All bounds are inclusive.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    # Valid ranges for a listing.
    min_year: int = 1990
    min_price: float = 500
    max_price: float = 200_000

    # Quality gate thresholds for a batch.
    min_rows: int = 100
    max_null_rate: float = 0.5
    min_year_valid: float = 0.5
    max_bad_year_share: float = 0.1

    def __post_init__(self) -> None:
        object.__setattr__(self, "run_time", as_utc(self.run_time))

    @property
    def audit_time(self) -> datetime:
        """The audit timestamp added to each row."""
        return self.run_time

    @property
    def current_year(self) -> int:
        """The latest valid model year, and the reference year for vehicle age."""
        return self.run_time.year
