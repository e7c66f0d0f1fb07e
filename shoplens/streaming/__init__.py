"""Structured Streaming versions of the jobs.

Each function starts a streaming query over a landing folder, runs it until the
files present are processed (``availableNow``), and returns the output table as
a reader sees it. Live deployments pass ``trigger`` (for example
``{"processingTime": "3 seconds"}``) and keep the query running. Every query
has its own checkpoint folder, so a restart resumes where it stopped, and its
sink is idempotent per micro-batch.
"""

from shoplens.streaming.dashboard import stream_dashboard_hourly
from shoplens.streaming.jobs import (
    stream_cdc_routing,
    stream_coupon_alerts,
    stream_daily_active_devices,
    stream_log_intake,
    stream_order_facts,
    stream_sale_detail,
    stream_user_dimension,
)
from shoplens.streaming.payments import stream_unpaid_orders

__all__ = [
    "stream_cdc_routing",
    "stream_coupon_alerts",
    "stream_daily_active_devices",
    "stream_dashboard_hourly",
    "stream_log_intake",
    "stream_order_facts",
    "stream_sale_detail",
    "stream_unpaid_orders",
    "stream_user_dimension",
]
