"""Build a Spark session with defaults suited to these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "lakecourier", local_cores: int | None = None, **settings: str
) -> SparkSession:
    """Get or create a session. The library does not require these settings; any session works.

    If `local_cores` is set, Spark runs in local mode. Otherwise `spark-submit` sets the master.
    """
    config = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # The application has a single user, so all its queries can share generated classes.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
    }
    if local_cores:
        config["spark.master"] = f"local[{local_cores}]"
        config["spark.sql.shuffle.partitions"] = str(local_cores)
    return (
        SparkSession.builder.appName(app_name)
        .config(map=config | settings)
        .getOrCreate()
    )
