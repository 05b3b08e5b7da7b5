"""Column expressions: message decoding, tokens and word lists, time buckets."""
