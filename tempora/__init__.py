"""tempora: weather-station analytics on Spark DataFrames.

Readers turn station registries and reading tables into typed DataFrames;
operators and plans compose Spark's built-in expressions into climate
summaries, data-quality checks, delivery ingest and kernel temperature
forecasts.  Every function takes and returns DataFrames, so Catalyst plans
and optimises the whole job.
"""

__version__ = "0.1.0"
