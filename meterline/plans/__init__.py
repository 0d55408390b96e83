"""Jobs that read tables, run operators and write results: the batch trip
job, incremental and merge maintenance, and one entry point per report."""
