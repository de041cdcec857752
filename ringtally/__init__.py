"""Call-centre analytics on PySpark: an hourly call summary, its ETL jobs, and reports."""

__version__ = "0.1.0"
