"""Job-level plans: analysis requests end to end, result formats and sinks."""
