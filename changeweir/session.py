"""SparkSession setup. Library functions accept any session and leave its config unchanged."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

from changeweir.plans.sizing import session_settings

# Streams and batches repeatedly plan similar queries. These settings let them share the codegen
# cache and avoid inspecting the Python call stack on every column operation.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = RLock()


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys


def create_job_session(app_name: str, input_bytes: int | None = None) -> SparkSession:
    """Get or create a job session, applying recommended sizing configs the cluster has not set."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    _set_missing_configs(
        spark, {"spark.sql.session.timeZone": "UTC", **session_settings(input_bytes)}
    )
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session for the duration of a short block."""
    with _settings_lock:
        applied_keys = _set_missing_configs(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
