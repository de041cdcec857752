"""Readers for the input tables and storage for the output tables."""
