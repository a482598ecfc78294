"""Structured Streaming jobs: scoring, drift monitoring, label upserts and ingestion.

Each job reads its table as a stream, writes through a checkpoint in the
shared folder, and runs with ``availableNow`` so a run processes what has
arrived and stops; running it again resumes from the last committed batch.
"""

from harbormaster.streaming.jobs import (
    arrivals_ingest_stream,
    arrivals_window_counts_stream,
    drift_by_hour,
    drift_stream,
    outcomes_upsert_stream,
    score_stream,
)

__all__ = [
    "arrivals_ingest_stream",
    "arrivals_window_counts_stream",
    "drift_by_hour",
    "drift_stream",
    "outcomes_upsert_stream",
    "score_stream",
]
