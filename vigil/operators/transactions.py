"""Core-banking investigation queries over transactions and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.network import strip_space
from vigil.functions.numeric import pct_rounded, safe_pct
from vigil.functions.text import failed_status


def transaction_status_share(transactions: DataFrame) -> DataFrame:
    """Transactions per exact status and their share of all rows, largest first.

    The denominator is a scalar subquery: one partial count per partition.
    """
    total = transactions.select(F.count("*")).scalar()
    return transactions.groupBy("status").agg(F.count("*").alias("count")).select(
        "status", "count", pct_rounded(F.col("count"), total).alias("percentage")
    ).orderBy(F.desc("count"))


def failed_transactions(transactions: DataFrame) -> DataFrame:
    """Transactions whose status is exactly 'failed', newest first, null times first."""
    return transactions.filter(F.col("status") == "failed").select(
        "account_number", "transaction_type", "amount", "error_message", "created_at"
    ).orderBy(F.col("created_at").desc_nulls_first())


def customers_with_failures(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Customers whose accounts had failed transactions, most failures first.

    Transactions are first reduced to one row per account (partial aggregation
    absorbs a hot account), then inner-joined: a customer without failures is
    dropped by the result's own condition, so the left join of the original
    query is not needed. Customers sharing an account each get its counts.
    """
    per_account = (
        transactions.filter(F.col("account_number").isNotNull())
        .groupBy("account_number")
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if(F.col("status") == "failed").cast("long").alias("failed_transactions"),
        )
        .filter(F.col("failed_transactions") > 0)
    )
    joined = customers.join(per_account, "account_number", "inner")
    return joined.select(
        "full_name", "account_number", "balance", "total_transactions", "failed_transactions"
    ).orderBy(F.desc("failed_transactions"))


def failed_transaction_reasons(transactions: DataFrame) -> DataFrame:
    """Failed transactions grouped by trimmed error message, with accounts and amount."""
    failed = transactions.filter(failed_status(F.col("status")))
    return failed.groupBy(strip_space(F.col("error_message")).alias("reason")).agg(
        F.count("*").alias("failures"),
        F.count_distinct("account_number").alias("accounts"),
        F.sum("amount").cast("decimal(28,2)").alias("amount_total"),
    )


def transaction_failure_by_type_hour(transactions: DataFrame) -> DataFrame:
    """Hourly failure rate per normalised transaction type."""
    rows = transactions.filter(F.col("created_at").isNotNull())
    agg = rows.groupBy(
        F.lower(strip_space(F.col("transaction_type"))).alias("transaction_type"),
        F.date_trunc("hour", "created_at").alias("bucket_start"),
    ).agg(
        F.count("*").alias("total"),
        F.count_if(failed_status(F.col("status"))).cast("long").alias("failed"),
    )
    return agg.withColumn("failure_pct", safe_pct(F.col("failed"), F.col("total")))


# Equivalent SQL (DuckDB dialect) over the stored tables, used to test the
# operators above.

TRANSACTION_STATUS_SHARE_SQL = """
SELECT status, count, CAST((count * 20000 + total) // (2 * total) AS DOUBLE) / 100 AS percentage
FROM (SELECT status, CAST(count(*) AS BIGINT) AS count, CAST(sum(count(*)) OVER () AS BIGINT) AS total
      FROM bank_transactions GROUP BY status)
"""

FAILED_TRANSACTIONS_SQL = """
SELECT account_number, transaction_type, amount, error_message, timezone('UTC', created_at) AS created_at
FROM bank_transactions WHERE status = 'failed'
"""

FAILED_TRANSACTION_REASONS_SQL = r"""
SELECT regexp_replace(error_message, '^\s+|\s+$', '', 'g') AS reason, CAST(count(*) AS BIGINT) AS failures,
       CAST(count(DISTINCT account_number) AS BIGINT) AS accounts,
       CAST(sum(amount) AS DECIMAL(28, 2)) AS amount_total
FROM bank_transactions WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'failed'
GROUP BY 1
"""

TRANSACTION_FAILURE_BY_TYPE_HOUR_SQL = r"""
SELECT transaction_type, bucket_start, total, failed, CAST(failed AS DOUBLE) * 100 / CAST(total AS DOUBLE) AS failure_pct
FROM (SELECT lower(regexp_replace(transaction_type, '^\s+|\s+$', '', 'g')) AS transaction_type,
             date_trunc('hour', timezone('UTC', created_at)) AS bucket_start, CAST(count(*) AS BIGINT) AS total,
             CAST(count(*) FILTER (WHERE lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'failed') AS BIGINT)
               AS failed
      FROM bank_transactions WHERE created_at IS NOT NULL GROUP BY 1, 2)
"""
