"""Readers and writers: reply logs, the month-partitioned store, file footers, JSON export."""
