"""Structured Streaming jobs.

Each job has two entry points. ``start_<job>(spark, <input locations>, output, state)`` starts the
streaming query; restarting it with the same ``output`` and ``state`` resumes it. The function without
the prefix takes ``(spark, data_dir)``, replays the stored logs through the streaming job and returns
its output.

Aggregations, deduplication and the stream-stream join use Spark's state store. Processing that depends
on per-key record order would send a hot key to a single task there, so those jobs keep their
state in keyed tables and run the skew-safe batch operators on each micro-batch.
"""
