"""Column expressions shared by the jobs: rounding, time buckets, labels, text, JSON."""
