"""Runnable jobs and reports, each taking (spark, root) for a table root."""
