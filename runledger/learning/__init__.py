"""ML jobs trained on historical runs: submission-time forecasts and log-based failure triage."""
