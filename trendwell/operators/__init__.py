"""DataFrame steps shared by the jobs: per-batch counts and caps, token generators, reports."""
