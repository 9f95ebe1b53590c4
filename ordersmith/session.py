"""A Spark session configured for these jobs.

On a cluster the session comes from the launcher; :func:`local_session` is
for running the jobs and tests on one machine.  Adaptive execution is on so
Spark sizes shuffles, converts joins to broadcasts from measured sizes, and
splits skewed join partitions (one diner, item or order can be hot).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

JOB_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a hot key's join even where that costs the next aggregate a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ordersmith",
                  checkpoint_dir: str | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in JOB_CONFIG.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None) -> None:
    """Use the cluster's checkpoint folder; set ``fallback`` only where none is named."""
    sc = spark.sparkContext
    if fallback and not sc.getConf().get("spark.checkpoint.dir", None) \
            and not sc.getCheckpointDir():
        sc.setCheckpointDir(fallback)
