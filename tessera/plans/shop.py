"""Shop order jobs: customer totals, spend summaries and amount statistics.

Money is summed as ``DECIMAL(20,2)`` so totals are exact in cents.  The
wholesale account that holds a large share of rows is pre-combined in every
task by the partial aggregate, so it never concentrates in one task.

Run the top-totals job from a shell::

    python -m tessera.plans.shop --orders /data/shop_orders.parquet [--out /data/top_totals]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import summaries
from tessera.runtime import new_run_dir
from tessera.sources import tables
from tessera.sources.ledger import LedgerSource


def customer_top_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten customers with the largest exact total spend."""
    return top_totals_at(spark, tables.shop_orders(spark, data_dir))


def top_totals_at(spark: SparkSession, orders: DataFrame, n: int = 10) -> DataFrame:
    return summaries.top_totals(orders, "customer_id", "amount", n)


def customer_spend_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, order count and half-up average order amount per customer, largest total first."""
    return summaries.spend_summary(tables.shop_orders(spark, data_dir), "customer_id", "amount")


def order_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, exact sum, extremes, mean and population variance / deviation of amounts."""
    return summaries.stats(tables.shop_orders(spark, data_dir), "amount")


def order_amount_histogram(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Equal-width histogram of amounts, empty buckets included."""
    return summaries.histogram(tables.shop_orders(spark, data_dir), "amount", buckets)


def order_ledger_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all order lines as one export of ledger files and return what the files hold."""
    path = out_dir or new_run_dir(spark, "order-ledger")
    spark.dataSource.register(LedgerSource)
    tables.shop_orders(spark, data_dir).write.format("ledger").mode("append").save(path)
    return spark.read.format("ledger").load(path)


CUSTOMER_TOP_TOTALS_SQL = """
SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS total_amount
FROM shop_orders WHERE amount IS NOT NULL
GROUP BY customer_id
ORDER BY total_amount DESC, customer_id
LIMIT 10
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
WITH t AS (
  SELECT customer_id, SUM(CAST(amount AS DECIMAL(20,2))) AS total, COUNT(*) AS n
  FROM shop_orders WHERE amount IS NOT NULL GROUP BY customer_id
), c AS (SELECT customer_id, total, n, CAST(total * 100 AS BIGINT) AS cents FROM t)
SELECT customer_id, CAST(total AS DECIMAL(20,2)) AS total_amount, n AS order_count,
       CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS DECIMAL(20,2)) AS avg_order_amount
FROM c ORDER BY total_amount DESC, customer_id
"""

ORDER_AMOUNT_STATS_SQL = """
SELECT COUNT(*) AS n,
       CAST(SUM(CAST(amount AS DECIMAL(20,2))) AS DECIMAL(20,2)) AS total,
       MIN(amount) AS min_amount, MAX(amount) AS max_amount,
       CAST(SUM(CAST(amount AS DECIMAL(20,2))) AS DOUBLE) / COUNT(*) AS mean,
       VAR_POP(amount) AS variance, SQRT(VAR_POP(amount)) AS stddev
FROM shop_orders WHERE amount IS NOT NULL
"""

ORDER_AMOUNT_HISTOGRAM_SQL = """
WITH v AS (SELECT amount AS x FROM shop_orders WHERE amount IS NOT NULL),
p AS (SELECT MIN(x) AS lo, MAX(x) AS hi, CASE WHEN MIN(x) = MAX(x) THEN 1 ELSE 10 END AS k FROM v),
q AS (SELECT lo, hi, k, (hi - lo) / k AS w FROM p),
b AS (SELECT CAST(range + 1 AS INTEGER) AS bucket FROM range(10)),
counts AS (
  SELECT CAST(CASE WHEN q.lo = q.hi THEN 1
                   ELSE LEAST(CAST(FLOOR((v.x - q.lo) / q.w) AS BIGINT) + 1, q.k) END AS INTEGER) AS bucket,
         COUNT(*) AS n
  FROM v, q GROUP BY 1
)
SELECT b.bucket,
       q.lo + (b.bucket - 1) * q.w AS lower,
       CASE WHEN b.bucket = q.k THEN q.hi ELSE q.lo + b.bucket * q.w END AS upper,
       COALESCE(counts.n, 0) AS n
FROM b JOIN q ON b.bucket <= q.k LEFT JOIN counts ON counts.bucket = b.bucket
ORDER BY b.bucket
"""


ORDER_LEDGER_EXPORT_SQL = "SELECT customer_id, item_id, amount FROM shop_orders"


def main(argv: list[str] | None = None) -> int:
    """Command-line job: top customer totals of an orders table."""
    parser = argparse.ArgumentParser(description="Top customers by total spend")
    parser.add_argument("--orders", required=True, help="Parquet table with customer_id and amount")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("-n", type=int, default=10)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("customer-top-totals").getOrCreate()
    result = top_totals_at(spark, spark.read.parquet(args.orders).select("customer_id", "amount"), args.n)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        for row in result.collect():
            print(f"{row['customer_id']}\t{row['total_amount']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
