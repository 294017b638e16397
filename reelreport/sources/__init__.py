"""Read input tables and write results to storage shared by all executors."""
