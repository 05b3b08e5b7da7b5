"""Readers and writers: landed tables, the decoded message log, stored summaries, topics."""
