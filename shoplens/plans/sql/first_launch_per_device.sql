SELECT log_date, mid, seq, ingest_ts, launches FROM first_launch
