"""Models trained on the profiling results."""
