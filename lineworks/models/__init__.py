"""Models that are trained on historical log data, saved, and used to score later records."""
