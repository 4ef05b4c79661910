"""Structured Streaming versions of the jobs: checkpointed state, watermarks and
exactly-once file sinks, driven by Kafka or by replayed record files."""
