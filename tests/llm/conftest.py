from hypothesis import HealthCheck, settings

# Disable timing checks: Spark jobs from other tests may still be running, which makes timings unreliable.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")
