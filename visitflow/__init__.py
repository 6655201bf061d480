"""visitflow: clickstream session analytics on Spark DataFrames.

The library rolls an e-commerce action log up into sessions and answers the
questions an analysis request (a *task*) asks of it: how visit durations and
step counts are distributed, a reproducible traffic-proportional sample of
sessions, the hottest categories and the most active sessions within them.
Every operator is a DataFrame-to-DataFrame function built from Spark
built-ins, so Catalyst plans each job end to end.
"""

__version__ = "0.1.0"
