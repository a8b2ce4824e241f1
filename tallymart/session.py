"""SparkSession defaults tuned for these jobs. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Capturing a call site for every column expression makes building wide plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or micro-batch compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the default settings, overridden by ``settings``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tallymart").config(map=options).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone, so other queries are unaffected."""
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for name, value in {**inherited, **settings}.items():
        session.conf.set(name, value)
    return session
