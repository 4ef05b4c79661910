"""Turn OpenTelemetry traces and metrics into service metrics with Spark.

The package is a set of ``DataFrame -> DataFrame`` operators shared by batch
jobs and Structured Streaming queries:

* ``sources``    read trace and metric topics (Kafka or replayed record files)
                 and the landed span and sample tables, always with explicit schemas;
* ``functions``  column expressions (attribute lookups, time buckets, series keys);
* ``operators``  decoding, request metrics, span metrics, temporality, Prometheus
                 translation, remote-write encoding and trace analytics;
* ``streaming``  the continuous versions of the jobs, with checkpoints and
                 idempotent sinks;
* ``plans``      end-to-end jobs that take ``(spark, tables_dir)`` and return the
                 result DataFrame.
"""

__all__ = ["schemas", "session"]
