"""Structured Streaming jobs over landed laps and car telemetry.

Every job keeps its progress in a checkpoint folder, so a stop and restart
resumes where it stopped.  Sinks are either Spark's file sink (exactly once
through its commit log) or ``foreachBatch`` writers that replace whole
partitions, which makes a replayed micro-batch harmless.
"""
