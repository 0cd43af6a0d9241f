"""Streaming services. Each function registers its queries with a ``Service`` and defines their sinks.

Feeds are read in arrival order. Lateness depends only on a message's event time and arrival time, never on its
micro-batch, so results are unaffected by batch boundaries and restarts.
"""
