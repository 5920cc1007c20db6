"""Jobs: daily ingest, mart refresh, backfill, the daily run and compaction."""
