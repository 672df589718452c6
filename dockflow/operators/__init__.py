"""Trip operators: filters, station rankings, usage counts and network summaries."""
