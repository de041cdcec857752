"""Batch jobs that build, refresh and repair the stored hourly summary."""
