"""Ticket ingestion from other platforms' text exports and change data capture (CDC) feeds."""
