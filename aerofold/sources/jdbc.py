"""Export the stored table to an external SQL database by one merge.

The rows are first written in parallel by the executors to a staging table
(Spark's JDBC writer, one connection per task), then one ANSI ``MERGE`` on a
single driver-side connection applies them in one transaction: existing keys
take the replaced columns, new keys are inserted and get the database's own
``id`` and ``created_at``.  The whole export is retried on connection
failures only: 3 attempts, sleeping 2, 4 and 6 seconds after each failure,
with a 5-second connect timeout; any other error fails at once and the
rolled-back transaction leaves the target unchanged.  Re-running an export is
harmless, because the merge is keyed.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerofold.schema import REPLACED, TABLE_NAMES

ATTEMPTS = 3
WAITS = (2, 4, 6)
CONNECT_TIMEOUT_SECONDS = 5
# SQLSTATE class 08 is "connection exception" in the SQL standard.
CONNECTION_SQLSTATE_CLASS = "08"

INSERTED = [c for c in TABLE_NAMES if c not in ("id", "created_at")]


class ExportError(RuntimeError):
    pass


def merge_statement(target: str, staging: str) -> str:
    """The keyed merge from the staging table into the target table."""
    sets = ", ".join(f"{c} = s.{c}" for c in REPLACED)
    cols = ", ".join(INSERTED)
    vals = ", ".join(f"s.{c}" for c in INSERTED)
    return (f"MERGE INTO {target} t USING {staging} s ON t.flight_id = s.flight_id "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def is_connection_error(exc: BaseException) -> bool:
    """True for failures to reach or keep the database connection."""
    text = f"{type(exc).__name__} {exc}"
    markers = ("SQLTransientConnectionException", "SQLNonTransientConnectionException",
               "ConnectException", "Connection refused", "SocketTimeoutException",
               f"SQLState: {CONNECTION_SQLSTATE_CLASS}", f"SQLSTATE: {CONNECTION_SQLSTATE_CLASS}")
    return any(m in text for m in markers) or getattr(exc, "sqlstate", "").startswith(CONNECTION_SQLSTATE_CLASS)


def with_retries(action: Callable[[], object], attempts: int = ATTEMPTS, waits=WAITS,
                 sleep: Callable[[float], None] = time.sleep, log: Callable[[str], None] = print):
    """Run ``action``; on a connection failure wait and try again."""
    for attempt in range(1, attempts + 1):
        try:
            return action()
        except Exception as exc:
            if not is_connection_error(exc):
                raise
            wait = waits[min(attempt - 1, len(waits) - 1)]
            log(f"connection failure on attempt {attempt} of {attempts}; waiting {wait} s: {exc}")
            sleep(wait)
    raise ExportError(f"database unreachable after {attempts} attempts")


def run_in_transaction(connection, statements: list[str]) -> None:
    """Execute statements on one connection as one transaction."""
    connection.setAutoCommit(False)
    try:
        stmt = connection.createStatement()
        try:
            for sql in statements:
                stmt.executeUpdate(sql)
        finally:
            stmt.close()
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def java_connection(spark: SparkSession, url: str, properties: dict):
    """A JDBC connection opened on the driver with the connect timeout."""
    jvm = spark._jvm
    jvm.java.sql.DriverManager.setLoginTimeout(CONNECT_TIMEOUT_SECONDS)
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    return jvm.java.sql.DriverManager.getConnection(url, props)


def export_table(table: DataFrame, url: str, target: str, staging: str, properties: dict | None = None,
                 connect: Callable[[], object] | None = None, sleep: Callable[[float], None] = time.sleep,
                 write_staging: Callable[[], None] | None = None) -> None:
    """Merge ``table`` (17 stored columns) into ``target`` by flight_id.

    ``connect`` and ``write_staging`` default to a real JDBC connection and
    Spark's JDBC writer; tests replace them.
    """
    spark = table.sparkSession
    properties = dict(properties or {})
    properties.setdefault("loginTimeout", CONNECT_TIMEOUT_SECONDS)

    def stage() -> None:
        (table.select(*INSERTED).write.mode("overwrite").option("truncate", "true")
         .jdbc(url, staging, properties=properties))

    def attempt() -> None:
        (write_staging or stage)()
        conn = connect() if connect is not None else java_connection(spark, url, properties)
        run_in_transaction(conn, [merge_statement(target, staging)])

    with_retries(attempt, sleep=sleep)


def read_sql_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                   partition_column: str = "id", partitions: int | None = None) -> DataFrame:
    """Read a stored flight table kept in a SQL database, in parallel.

    The read is split into ``partitions`` ranges of ``partition_column``
    between its current bounds, one connection per task.
    """
    properties = dict(properties or {})
    bounds = (spark.read.jdbc(url, f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}) b", properties=properties).first())
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=n, properties=properties)
