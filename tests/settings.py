"""Spark session configurations that must not affect query results."""

from contextlib import ExitStack, contextmanager

from wardlens.operators.skew import HOT_KEY_SAMPLE_RATE_CONF
from wardlens.session import setting

# Force large-data code paths on small inputs: no broadcast joins, multiple partitions, and every hot key detected.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
    HOT_KEY_SAMPLE_RATE_CONF: "1",
}

# A time zone with DST transitions, where some local times don't exist and others occur twice.
DST_TIMEZONE_CONF = {"spark.sql.session.timeZone": "Europe/Berlin"}


@contextmanager
def applied(spark, settings):
    with ExitStack() as stack:
        for key, value in settings.items():
            stack.enter_context(setting(spark, key, value))
        yield
