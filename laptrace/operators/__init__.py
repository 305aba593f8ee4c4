"""DataFrame -> DataFrame operators over telemetry samples, laps and corners."""
