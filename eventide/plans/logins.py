"""Login attack detection jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.operators import detect as D
from eventide.session import use_utc
from eventide.sources.tables import read_table


def _logins(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "login_events")


def login_fail_burst(spark: SparkSession, folder: str) -> DataFrame:
    """First of two or more failures gathered by a check two seconds after a login."""
    return D.login_fail_burst(_logins(spark, folder))


LOGIN_FAIL_BURST_SQL = """
WITH e AS (SELECT user_id, ip, trim(event_type) AS event_type, epoch_s, line_no FROM login_events),
f AS (
  SELECT f.*, (SELECT min(x.epoch_s) FROM e x WHERE x.user_id = f.user_id
                AND x.epoch_s BETWEEN f.epoch_s - 2 AND f.epoch_s) + 2 AS check_epoch_s
  FROM e f WHERE f.event_type = 'fail'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, check_epoch_s ORDER BY epoch_s, line_no) AS k,
         count(*) OVER (PARTITION BY user_id, check_epoch_s) AS n FROM f
)
SELECT user_id, ip, event_type, epoch_s, line_no, check_epoch_s FROM r WHERE k = 1 AND n >= 2
"""


def login_fail_consecutive(spark: SparkSession, folder: str) -> DataFrame:
    """A failure right after a failure of the same user, in arrival order, within two seconds."""
    return D.login_fail_consecutive(_logins(spark, folder))


LOGIN_FAIL_CONSECUTIVE_SQL = """
WITH e AS (
  SELECT user_id, ip, trim(event_type) AS event_type, epoch_s, line_no,
         lag(trim(event_type)) OVER (PARTITION BY user_id ORDER BY line_no) AS prev_type,
         lag(epoch_s) OVER (PARTITION BY user_id ORDER BY line_no) AS prev_epoch
  FROM login_events
)
SELECT user_id, ip, event_type, epoch_s, line_no FROM e
WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_s < prev_epoch + 2
"""


def login_fail_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Pattern 'failure, then immediately another failure within two seconds' per user."""
    return D.login_fail_pattern(_logins(spark, folder))


LOGIN_FAIL_PATTERN_SQL = """
WITH e AS (
  SELECT user_id, trim(event_type) AS event_type, epoch_s, line_no,
         lag(trim(event_type)) OVER (PARTITION BY user_id ORDER BY epoch_s, line_no) AS prev_type,
         lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, line_no) AS prev_epoch,
         lag(line_no) OVER (PARTITION BY user_id ORDER BY epoch_s, line_no) AS first_line_no
  FROM login_events
)
SELECT user_id, epoch_s, event_type, line_no, first_line_no FROM e
WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_s - prev_epoch < 2
"""
