"""The star schema, the wide view, reports and runnable jobs."""
