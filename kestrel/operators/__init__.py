"""DataFrame operators: profiling, cleaning, outliers, ranks, sequences,
set overlaps, distributions, hypothesis tests and experiment checks."""
