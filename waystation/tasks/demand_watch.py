"""Per-station streaming state and alert detection over hourly request counts.

Hours are counted from the Unix epoch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = "next_hour long, score long, hours array<long>, counts array<long>"
ALERTS_SCHEMA = "station string, hour long, kind string, n_requests long, n_before long"

_HOUR_MS = 3_600_000


class AlertRules(NamedTuple):
    """Thresholds for surge and silence alerts, relative to a baseline over the last ``days``.

    Surges are detected with a cumulative sum (CUSUM; Page, 1954) floored at 0. Each hour adds its
    request count, minus ``allowance`` and ``factor`` times the mean for that hour of the day. At
    ``surge_requests`` an alert is raised and the sum resets. A silence is ``silent_hours`` without
    a request, after at least ``busy_requests`` in the preceding ``days``.
    """

    days: int = 7
    factor: int = 2
    allowance: int = 1
    surge_requests: int = 3
    silent_hours: int = 24
    busy_requests: int = 14


@dataclass
class StationDemandState:
    """A station's recent non-zero hourly ``counts`` and its CUSUM ``score`` before ``next_hour``.

    The score is scaled by the number of baseline days to keep it an integer.
    """

    rules: AlertRules
    next_hour: int
    score: int
    counts: dict[int, int]

    def due_hours(self) -> list[int]:
        """Return the unevaluated hours that could raise an alert, in ascending order."""
        hours = {
            hour + lag for hour in self.counts for lag in (0, self.rules.silent_hours)
        }
        return sorted(hour for hour in hours if hour >= self.next_hour)

    def judge(self, until: int) -> list[tuple[int, str, int, int]]:
        """Evaluate the hours before ``until``, evict expired counts and return the alerts."""
        rules, alerts = self.rules, []
        for hour in (hour for hour in self.due_hours() if hour < until):
            while self.score and self.next_hour < hour:
                self._add(self.next_hour)
            baseline_count = self._add(hour)
            if self.score >= rules.days * rules.surge_requests:
                alerts.append((hour, "surge", self.counts[hour], baseline_count))
                self.score = 0
            if hour not in self.counts and not self._total(hour, rules.silent_hours):
                baseline_count = self._total(hour - rules.silent_hours, 24 * rules.days)
                alerts += [(hour, "silence", 0, baseline_count)] * (
                    baseline_count >= rules.busy_requests
                )
        cutoff_hour = self.next_hour - 24 * rules.days - rules.silent_hours
        self.counts = {
            hour: count for hour, count in self.counts.items() if hour >= cutoff_hour
        }
        return alerts

    def _add(self, hour: int) -> int:
        days, factor, allowance = self.rules[:3]
        baseline_count = sum(
            self.counts.get(hour - 24 * days_ago, 0) for days_ago in range(1, days + 1)
        )
        excess = days * (self.counts.get(hour, 0) - allowance) - factor * baseline_count
        self.score, self.next_hour = max(self.score + excess, 0), hour + 1
        return baseline_count

    def _total(self, end_hour: int, n_hours: int) -> int:
        return sum(
            count
            for hour, count in self.counts.items()
            if end_hour - n_hours < hour <= end_hour
        )


def detect_station_alerts(
    rules: AlertRules, station: str, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Add finalized counts to state, emit alerts up to the watermark and set the next timeout."""
    new_counts = {
        int(hour): int(n)
        for pdf in batches
        for hour, n in zip(pdf.hour, pdf.n_requests)
    }
    if state.exists:
        next_hour, score, hours, counts = state.get
        demand = StationDemandState(
            rules, next_hour, score, dict(zip(hours, counts)) | new_counts
        )
    else:
        demand = StationDemandState(
            rules, min(new_counts) + 24 * rules.days, 0, new_counts
        )
    alerts = demand.judge(
        until=max([state.getCurrentWatermarkMs() // _HOUR_MS, *new_counts])
    )
    state.update(
        (
            demand.next_hour,
            demand.score,
            list(demand.counts),
            list(demand.counts.values()),
        )
    )
    if due_hours := demand.due_hours():
        state.setTimeoutTimestamp(due_hours[0] * _HOUR_MS + 1)
    if alerts:
        alerts_pdf = pd.DataFrame(
            alerts, columns=["hour", "kind", "n_requests", "n_before"]
        )
        yield alerts_pdf.assign(station=station)
