"""Whole jobs and reports over a folder of raw tables.

Every public function here takes ``(spark, root, ...)``: ``root`` is the folder
holding ``app_logs.parquet``, ``change_feed.parquet``, ``search_requests.parquet``
and ``provinces.parquet``. Parameters such as the report day default to
``shoplens.plans.defaults``.
"""
