"""Hypothesis settings for the corpus operator tests."""

from hypothesis import HealthCheck, settings

# A Spark session runs on the same machine, so per-example timings are unreliable.
settings.register_profile(
    "beside-spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside-spark")
