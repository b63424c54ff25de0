"""Incremental jobs: Structured Streaming over arriving files."""

from clientele.streaming.jobs import (
    append_new,
    read_stream,
    stream_churn_events,
    stream_closing_balance,
    stream_current_plans,
    stream_idle_alerts,
    stream_monthly_active,
    stream_points,
)

__all__ = [
    "append_new",
    "read_stream",
    "stream_churn_events",
    "stream_closing_balance",
    "stream_current_plans",
    "stream_idle_alerts",
    "stream_monthly_active",
    "stream_points",
]
