"""Weather station pipelines that turn HTML pages into raw readings, cleaned time series and climate statistics."""
