"""Models trained on timetables and requests, each evaluated on held-out data."""
