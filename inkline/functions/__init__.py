"""Column expressions used by the jobs: text cleaning, integer parsing, keywords, time buckets."""
