"""Writers: landed CSV, day-partitioned and flat event tables, summaries."""
