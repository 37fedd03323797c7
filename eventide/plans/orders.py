"""Order timeout and payment reconciliation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import detect as D
from eventide.operators import joins as J
from eventide.session import use_utc
from eventide.sources.tables import read_table


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "order_events")


def _receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receipts")


_EVENTS = """
WITH ev AS (
  SELECT order_id, trim(event_type) AS event_type, trim(tx_id) AS tx_id, epoch_s, line_no
  FROM order_events WHERE trim(event_type) IN ('create', 'pay')
), c AS (
  SELECT order_id, arg_min(epoch_s, (epoch_s, line_no)) AS ce, arg_min(line_no, (epoch_s, line_no)) AS cl
  FROM ev WHERE event_type = 'create' GROUP BY order_id
), mc AS (
  SELECT c.order_id, p.epoch_s AS pe, p.tx_id AS tx,
         row_number() OVER (PARTITION BY c.order_id ORDER BY p.epoch_s, p.line_no) AS k
  FROM c JOIN ev p ON p.order_id = c.order_id AND p.event_type = 'pay'
   AND (p.epoch_s > c.ce OR (p.epoch_s = c.ce AND p.line_no > c.cl)) AND p.epoch_s - c.ce < 900
), m AS (SELECT order_id, pe, tx FROM mc WHERE k = 1)
"""


def order_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per created order: paid within 15 minutes of the create, or timed out."""
    return D.order_payment_status(_orders(spark, folder)).drop("tx_id")


ORDER_PAYMENT_STATUS_SQL = _EVENTS + """
SELECT c.order_id, c.ce AS create_epoch_s, CASE WHEN m.pe IS NULL THEN 'timeout' ELSE 'success' END AS status,
       m.pe AS pay_epoch_s
FROM c LEFT JOIN m USING (order_id)
"""


def order_timeout_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Alert for each created order still unpaid 15 minutes after its creation."""
    return D.order_timeout_alert(_orders(spark, folder))


ORDER_TIMEOUT_ALERT_SQL = """
WITH ev AS (SELECT order_id, trim(event_type) AS t, epoch_s, line_no FROM order_events
            WHERE trim(event_type) IN ('create', 'pay')),
o AS (SELECT order_id, arg_min(epoch_s, (epoch_s, line_no)) FILTER (WHERE t = 'create') AS ce,
             min(epoch_s) FILTER (WHERE t = 'pay') AS fp FROM ev GROUP BY order_id)
SELECT order_id, ce + 900 AS deadline_epoch_s, 'order timeout' AS msg FROM o
WHERE ce IS NOT NULL AND (fp IS NULL OR fp > ce + 900)
"""


def tx_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment paired with the receipt of the same transaction."""
    return J.tx_match(_orders(spark, folder), _receipts(spark, folder))


_TX = """
WITH p AS (
  SELECT trim(tx_id) AS tx_id, arg_min(order_id, (epoch_s, line_no)) AS order_id, min(epoch_s) AS pay_epoch_s
  FROM order_events WHERE trim(event_type) = 'pay' AND trim(tx_id) <> '' GROUP BY trim(tx_id)
), rr AS (
  SELECT trim(tx_id) AS tx_id, epoch_s AS receipt_epoch_s, pay_channel,
         row_number() OVER (PARTITION BY trim(tx_id) ORDER BY epoch_s, pay_channel NULLS LAST) AS k
  FROM receipts WHERE tx_id IS NOT NULL
), r AS (SELECT tx_id, receipt_epoch_s, pay_channel FROM rr WHERE k = 1)
"""

TX_MATCH_SQL = _TX + """
SELECT tx_id, order_id, pay_epoch_s, pay_channel, receipt_epoch_s FROM p JOIN r USING (tx_id)
"""


def tx_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Payments without a receipt and receipts without a payment."""
    return J.tx_unmatched(_orders(spark, folder), _receipts(spark, folder))


TX_UNMATCHED_SQL = _TX + """
SELECT tx_id, 'pay' AS side, order_id, pay_epoch_s AS epoch_s, CAST(NULL AS VARCHAR) AS pay_channel
FROM p WHERE tx_id NOT IN (SELECT tx_id FROM r)
UNION ALL
SELECT tx_id, 'receipt', CAST(NULL AS BIGINT), receipt_epoch_s, pay_channel
FROM r WHERE tx_id NOT IN (SELECT tx_id FROM p)
"""


def order_settlement_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per created order, its payment status and the receipt of the matched transaction."""
    status = D.order_payment_status(_orders(spark, folder))
    receipts = J.receipts_first(_receipts(spark, folder))
    matched = F.col("status") == "success"
    # Orders without a payment get a key of their own, or they would all meet in one partition.
    key = F.when(matched, F.col("tx_id")).otherwise(F.concat(F.lit("unpaid order "), F.col("order_id").cast("string")))
    joined = status.withColumn("key", key).join(receipts.withColumnRenamed("tx_id", "key"), "key", "left")
    return joined.select("order_id", "status", F.when(matched, F.col("tx_id")).alias("tx_id"),
                         F.when(matched, F.col("receipt_epoch_s")).alias("receipt_epoch_s"),
                         F.when(matched, F.col("pay_channel")).alias("pay_channel"))


ORDER_SETTLEMENT_STATUS_SQL = _EVENTS + """
, rr AS (
  SELECT trim(tx_id) AS tx_id, epoch_s AS receipt_epoch_s, pay_channel,
         row_number() OVER (PARTITION BY trim(tx_id) ORDER BY epoch_s, pay_channel NULLS LAST) AS k
  FROM receipts WHERE tx_id IS NOT NULL
), r AS (SELECT tx_id, receipt_epoch_s, pay_channel FROM rr WHERE k = 1)
SELECT c.order_id, CASE WHEN m.pe IS NULL THEN 'timeout' ELSE 'success' END AS status, m.tx AS tx_id,
       r.receipt_epoch_s, r.pay_channel
FROM c LEFT JOIN m USING (order_id) LEFT JOIN r ON r.tx_id = m.tx
"""


def refunds_due(spark: SparkSession, folder: str) -> DataFrame:
    """Confirmed payments to send back: they came too late, came twice, or belong to no order."""
    return J.refunds_due(_orders(spark, folder), _receipts(spark, folder))


REFUNDS_DUE_SQL = """
WITH p AS (
  SELECT trim(tx_id) AS tx_id, arg_min(order_id, (epoch_s, line_no)) AS order_id, min(epoch_s) AS pay_epoch_s
  FROM order_events WHERE trim(event_type) = 'pay' AND trim(tx_id) <> '' GROUP BY 1
), r AS (
  SELECT trim(tx_id) AS tx_id, first(pay_channel ORDER BY epoch_s, pay_channel NULLS LAST) AS pay_channel
  FROM receipts WHERE tx_id IS NOT NULL GROUP BY 1
), c AS (SELECT order_id, min(epoch_s) AS created FROM order_events WHERE trim(event_type) = 'create' GROUP BY 1),
k AS (
  SELECT p.*, pay_channel, created, coalesce(pay_epoch_s <= created + 900, false) AS in_time
  FROM p JOIN r USING (tx_id) LEFT JOIN c USING (order_id)
), n AS (SELECT *, row_number() OVER (PARTITION BY order_id, in_time ORDER BY pay_epoch_s, tx_id) AS n FROM k)
SELECT tx_id, order_id, pay_epoch_s, pay_channel,
       CASE WHEN created IS NULL THEN 'no_order' WHEN NOT in_time THEN 'late' ELSE 'double' END AS reason
FROM n WHERE NOT (in_time AND n = 1)
"""
