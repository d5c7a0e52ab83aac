"""Batch and streaming Spark jobs over keyed event logs."""
