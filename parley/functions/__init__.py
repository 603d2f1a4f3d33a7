"""Column-level and frame-level building blocks: text rules, instants,
skew-safe numbering, scan pruning and English stemming."""
