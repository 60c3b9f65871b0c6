"""Hypothesis settings: deterministic examples, and no deadlines because the tests share the machine with Spark."""

from hypothesis import HealthCheck, settings

settings.register_profile(
    "beside_spark",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("beside_spark")
