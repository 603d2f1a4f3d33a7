"""DataFrame-to-DataFrame operators over a bundle of chat tables.

``messages`` and ``fulltext`` (timelines and searches), ``access`` (directory,
gates, sidebars), ``invitations`` (reports and screens), ``ingest`` (validated
bulk writes) and ``integrity`` (audits, quarantine, erasure). Each ``*_sql``
module states the expected results of its neighbour in DuckDB SQL for tests.
"""
