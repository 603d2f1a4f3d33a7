"""Composite work: ready-made jobs of (spark, root), whole pages served in bulk,
and the replay of a mixed write log."""
