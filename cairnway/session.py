"""Spark session setup with recommended defaults. The jobs do not require any of these settings."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The AWS SDK's default credential chain: environment, web identity, profile, container, instance.
AWS_DEFAULT_CREDENTIALS = (
    "software.amazon.awssdk.auth.credentials.DefaultCredentialsProvider"
)

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Use a single class loader so that all of an application's streams share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_object_store_settings(
    options: Mapping[str, str] | None = None, *, default_credentials: bool = False
) -> dict[str, str]:
    """Build Spark settings for ``s3a://`` locations from S3A options such as ``endpoint``."""
    s3a_options = (
        {"aws.credentials.provider": AWS_DEFAULT_CREDENTIALS}
        if default_credentials
        else {}
    )
    s3a_options.update(options or {})
    return {f"spark.hadoop.fs.s3a.{name}": value for name, value in s3a_options.items()}


def build_session(
    app_name: str,
    *,
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
