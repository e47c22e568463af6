"""Reading the raw tables and writing results (tables, views, versions, logs)."""
