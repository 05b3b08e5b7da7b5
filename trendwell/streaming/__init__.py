"""Structured Streaming consumers of the topics and the resumable feed relay."""
