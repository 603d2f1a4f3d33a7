"""Structured Streaming jobs that keep feeds, postings and sidebars current."""
