"""Lap-telemetry analytics on Spark.

Raw samples from a racing game's telemetry feed are profiled, turned into
per-sample features, cut into laps, sectors and corners, reported on and used
to train MLlib models.  Every operator is a ``DataFrame -> DataFrame``
transformation keyed by ``(session_id, lap_number)`` so that many sessions are
processed at once by the same plan.
"""

__all__ = ["config", "functions", "sources", "operators", "plans", "streaming"]
