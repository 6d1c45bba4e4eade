"""Ratings, graph measures and learned models over classifications and laps.

Spark computes every input table (classifications, pairwise results,
sufficient statistics) with partial aggregation.  Where a method is a small
dense solve or a recurrence in time order, it runs per group with
``applyInPandas`` on that group's already-aggregated rows: a season's
results (sessions times grid), never its laps or samples.
"""
