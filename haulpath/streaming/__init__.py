"""Incremental and streaming loads into stored tables."""

from haulpath.streaming.ingest import (
    EventStore,
    MilestoneStore,
    ingest_status_events,
    read_stream,
    stored_lane_week_spend,
    stream_path,
    stream_tracking_milestones,
    stored_headers,
    upsert_headers,
    upsert_lane_week_spend,
)

__all__ = [
    "EventStore",
    "MilestoneStore",
    "ingest_status_events",
    "read_stream",
    "stored_lane_week_spend",
    "stream_path",
    "stream_tracking_milestones",
    "stored_headers",
    "upsert_headers",
    "upsert_lane_week_spend",
]
