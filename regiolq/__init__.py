"""Regional economic specialization (location quotients) on Apache Spark.

Start with ``regiolq.catalog`` for the named queries, ``regiolq.model.Study``
for one folder of delivered tables, and ``regiolq.plans.layers`` for the jobs
that build and refresh a warehouse.
"""
