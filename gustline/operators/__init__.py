"""DataFrame-to-DataFrame operators, independent of sources and sinks.

Most are lazy and only build a query plan. Two-pass operators run the first pass eagerly and
materialise its result in the cluster's shared directory.
"""
