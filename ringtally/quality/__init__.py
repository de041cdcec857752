"""Data quality checks for the tickets, the client dimension and the stored summary."""
