"""Individual stages of the loads and the daily report, for tracing how a metric is derived."""
