"""Data sources and sinks: input feeds, log folders, databases and stored tables."""
