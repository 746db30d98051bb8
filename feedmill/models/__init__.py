"""Models trained on feed data and job telemetry."""
