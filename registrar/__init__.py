"""University records on Spark: load, clean, report, apply audited
enrollment changes in batches or as a stream, generate seeded datasets and
report on database telemetry exports."""
