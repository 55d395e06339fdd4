"""Export tables with Spark and keep a masked, one-row-per-work-order audit of the export jobs."""

__version__ = "0.2.0"
