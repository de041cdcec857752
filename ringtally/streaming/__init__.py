"""Structured Streaming jobs that keep tables up to date as tickets, changes and files arrive.

Every job commits each micro-batch as one table version, and batch processing is idempotent. A job
restarted from the same checkpoint neither loses nor duplicates rows.
"""
