"""deskload: workload scoring of support agents on Apache Spark.

Counts the finished tickets of each agent per interval, builds a band around the
agent's own history and rates the latest interval 0 (under-loaded), 1 (normal)
or 2 (over-loaded).  See ``deskload.operators.scoring`` for the two scorers and
``deskload.plans.jobs`` / ``deskload.streaming.jobs`` for ready-to-run jobs.
"""
