"""Registry of streaming views that can be started by name."""

from typing import Literal

from feedpulse.streaming import (
    accounts,
    alerts,
    bounded,
    ingest,
    monitors,
    sessions,
    windows,
)

VIEWS = {
    "sliding_engagement": windows.start_sliding_engagement,
    "late_revisions": windows.start_late_revisions,
    "dedup_engagement": windows.start_deduplicated_engagement,
    "closed_windows": bounded.start_closed_windows,
    "bounded_upsert": bounded.start_watermarked_engagement,
    "sessions": sessions.start_sessions,
    "latest_posts": accounts.start_latest_posts,
    "account_totals": accounts.start_account_totals,
    "heavy_accounts": accounts.start_heavy_accounts,
    "follower_alerts": alerts.start_follower_alerts,
    "archive_ingest": ingest.start_ingest,
    "delivery_match": monitors.start_delivery_match,
    "error_monitor": monitors.start_error_monitor,
}

View = Literal[tuple(VIEWS)]

# Views that require micro-batches in arrival order.
OrderedView = Literal["closed_windows", "bounded_upsert", "follower_alerts"]
