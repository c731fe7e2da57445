"""DataFrame-to-DataFrame operators for the four workloads."""
