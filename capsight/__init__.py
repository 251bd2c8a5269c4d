"""capsight: service-capacity analytics on Spark.

Reads benchmark telemetry (raw metric samples, derived metric series, request
logs, status polls, experiment grids), shapes it into load-normalised training
datasets, summarises it, fits response-time / cpu / memory models and ranks
candidate resource settings for many services at once, in batch and as
Structured Streaming jobs.

Layout:
    sources/    explicit-schema scans, ingest jobs with quarantine, sinks
    functions/  column expressions (pod parsing, quantities, closed-form model)
    operators/  DataFrame -> DataFrame building blocks
    plans/      jobs of (spark, base_dir) that read the tables and compose operators
    streaming/  Structured Streaming jobs
"""

from capsight.config import WEIGHT_PRESETS, Thresholds

__all__ = ["Thresholds", "WEIGHT_PRESETS"]
