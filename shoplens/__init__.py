"""shoplens: real-time shop analytics on Spark DataFrames and Structured Streaming.

The package turns raw app logs and the shop database's change feed into the
tables a shop dashboard needs: daily active devices, order facts, coupon-abuse
alerts, a sale-detail wide table and its keyword search.

Layout:
    functions/  column expressions (JSON decoding, time, text, money)
    sources/    fixed-schema readers for the raw tables and keyed table sinks
    operators/  DataFrame -> DataFrame building blocks, batch and stream alike
    plans/      whole jobs and reports over a folder of tables
    streaming/  the same jobs as Structured Streaming queries
"""

from shoplens.session import build_session, ensure_utc, work_dir

__all__ = ["build_session", "ensure_utc", "work_dir"]
