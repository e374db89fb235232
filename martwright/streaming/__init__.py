"""Streaming jobs that incrementally update tables as files arrive in the source directories.

Each job writes its tables and checkpoint to ``output_dir``; rerunning with the same directory
resumes from the checkpoint. ``max_files`` limits the files per micro-batch, and ``every`` sets a
trigger interval (such as ``"5 minutes"``) that keeps the job running instead of returning once all
available data is processed. No job uses a watermark, because late rows must never be dropped.
"""

from martwright.streaming.dimensions import (
    stream_product_history,
    stream_salespeople_upsert,
)
from martwright.streaming.epidemic import (
    stream_peak_infection,
    stream_rolling_vaccinations,
)
from martwright.streaming.orders import stream_daily_order_totals, stream_fact_load
from martwright.streaming.patients import stream_latest_phone, stream_quality_scorecard

__all__ = [
    "stream_fact_load",
    "stream_daily_order_totals",
    "stream_product_history",
    "stream_salespeople_upsert",
    "stream_latest_phone",
    "stream_quality_scorecard",
    "stream_rolling_vaccinations",
    "stream_peak_infection",
]
