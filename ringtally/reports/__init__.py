"""Dashboard reports: daily metrics, KPIs by agent, campaign and client, trends and outcomes."""
