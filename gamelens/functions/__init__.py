"""Column-level helpers shared by the jobs: rounding, loose JSON, ranks."""
