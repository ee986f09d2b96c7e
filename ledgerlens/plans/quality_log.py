"""Appending the quality scorecard to a relational log table through Spark's JDBC writer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.schema import SCORECARD_COLUMNS
from ledgerlens.sources.io import append_jdbc, read_jdbc

CONF_PREFIX = "spark.ledgerlens.qualityLog"
DEFAULT_URL = "jdbc:derby:memory:ledgerlens_quality;create=true"
DEFAULT_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def connection_from_conf(spark: SparkSession) -> tuple[str, str, dict[str, str]]:
    """URL, table name and connection properties from the session's settings."""
    conf = spark.conf
    url = conf.get(f"{CONF_PREFIX}.url", DEFAULT_URL)
    table = conf.get(f"{CONF_PREFIX}.table", "data_quality_logs")
    props = {"driver": conf.get(f"{CONF_PREFIX}.driver", DEFAULT_DRIVER)}
    for key in ("user", "password"):
        value = conf.get(f"{CONF_PREFIX}.{key}", None)
        if value:
            props[key] = value
    return url, table, props


def append_scorecard(card: DataFrame, url: str, table: str, props: dict[str, str]) -> DataFrame:
    """Append the one-row scorecard with its logging time; return the whole log, oldest first."""
    stamped = card.select(*SCORECARD_COLUMNS, F.current_timestamp().alias("logged_at"))
    append_jdbc(stamped, url, table, props)
    log = read_jdbc(card.sparkSession, url, table, props)
    return log.orderBy("logged_at").select(*SCORECARD_COLUMNS)
