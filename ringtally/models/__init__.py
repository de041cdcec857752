"""Models trained on tickets and evaluated on held-out calls from a later period.

Calls are aggregated to counts per campaign, agent or text before any iterative fitting.
Per-campaign and per-agent parameters stay in tables and are joined, because their number grows
with the size of the call centre.
"""
