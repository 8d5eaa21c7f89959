"""Per-micro-batch run time for long-running streams."""

from dataclasses import dataclass, field, fields
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit, unix_micros, year

from forecourt.functions.dates import utc_date
from forecourt.rules import Rules


@dataclass(frozen=True, eq=False)
class RollingRules(Rules):
    """Streaming rules whose run time advances with each micro-batch, so a new model year becomes valid on January 1.

    ``clock`` replaces ``run_time``. It defaults to the micro-batch start time, which Spark stores in the checkpoint
    and reuses when it replays the batch.
    """

    clock: Column = field(default_factory=current_timestamp)

    @property
    def audit_time(self) -> Column:
        """The audit timestamp added to each row."""
        return self.clock

    @property
    def current_year(self) -> Column:
        """The latest valid model year."""
        return year(utc_date(self.clock))


def run_time_column(rules: Rules) -> Column:
    """Return the ``run_micros`` column that a stream must select in order to use :func:`batch_rules`."""
    return unix_micros(lit(rules.audit_time)).alias("run_micros")


def batch_rules(batch_df: DataFrame, rules: Rules) -> Rules:
    """Pin the rules to this micro-batch's run time. A clock evaluated inside the batch would differ on replay."""
    settings = {
        rule_field.name: getattr(rules, rule_field.name) for rule_field in fields(Rules)
    }
    if first_row := batch_df.select("run_micros").first():
        settings["run_time"] = datetime.fromtimestamp(0, UTC) + timedelta(
            microseconds=first_row.run_micros
        )
    return Rules(**settings)
