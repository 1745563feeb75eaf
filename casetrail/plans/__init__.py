"""Composed plans: layer wiring, questions, reports, approximate monitors, models, refresh, jobs."""
