"""Query plans: DataFrame-to-DataFrame transforms and the jobs that run them on a data folder."""
