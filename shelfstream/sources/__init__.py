"""Readers and writers: tables, CSV deliveries, JSON snapshots, reports, text and message topics."""
