"""Transaction and retry policy of the SQL export, with fake connections.

No database is started: the fakes record what the export asks of a JDBC
connection."""

from __future__ import annotations

import pytest

from aerofold.sources import jdbc


class FakeStatement:
    def __init__(self, conn):
        self.conn = conn

    def executeUpdate(self, sql):
        if self.conn.fail_sql:
            raise RuntimeError("syntax error in statement")
        self.conn.executed.append(sql)
        return 1

    def close(self):
        pass


class FakeConnection:
    def __init__(self, fail_sql=False):
        self.fail_sql, self.executed, self.log = fail_sql, [], []

    def setAutoCommit(self, flag):
        self.log.append(("autocommit", flag))

    def createStatement(self):
        return FakeStatement(self)

    def commit(self):
        self.log.append("commit")

    def rollback(self):
        self.log.append("rollback")

    def close(self):
        self.log.append("close")


class ConnectionDown(Exception):
    sqlstate = "08001"


def test_merge_statement_updates_replaced_columns_only():
    sql = jdbc.merge_statement("flights", "flights_staging")
    assert sql.startswith("MERGE INTO flights t USING flights_staging s ON t.flight_id = s.flight_id")
    update = sql.split("WHEN MATCHED THEN UPDATE SET ")[1].split(" WHEN NOT MATCHED")[0]
    assert [p.split(" = ")[0] for p in update.split(", ")] == \
        ["actual_departure", "actual_arrival", "status", "delay_minutes", "delay_category",
         "weather_condition", "event_timestamp"]
    assert "created_at" not in sql and " id," not in sql


def test_one_transaction_commits():
    conn = FakeConnection()
    jdbc.run_in_transaction(conn, ["A", "B"])
    assert conn.executed == ["A", "B"]
    assert conn.log == [("autocommit", False), "commit", "close"]


def test_other_errors_fail_at_once_and_roll_back(spark):
    conn = FakeConnection(fail_sql=True)
    sleeps = []
    table = spark.createDataFrame([], "flight_id string")
    with pytest.raises(RuntimeError, match="syntax"):
        jdbc.export_table(table, "jdbc:none", "flights", "stage", connect=lambda: conn,
                          sleep=sleeps.append, write_staging=lambda: None)
    assert "rollback" in conn.log and "commit" not in conn.log and sleeps == []


def test_connection_failures_retry_three_times(spark):
    sleeps, calls = [], []

    def connect():
        calls.append(1)
        raise ConnectionDown("connection refused")

    table = spark.createDataFrame([], "flight_id string")
    with pytest.raises(jdbc.ExportError):
        jdbc.export_table(table, "jdbc:none", "flights", "stage", connect=connect,
                          sleep=sleeps.append, write_staging=lambda: None)
    assert len(calls) == 3 and sleeps == [2, 4, 6]


def test_recovers_after_a_connection_failure(spark):
    sleeps, conns = [], [ConnectionDown("down"), FakeConnection()]

    def connect():
        c = conns.pop(0)
        if isinstance(c, Exception):
            raise c
        return c

    table = spark.createDataFrame([], "flight_id string")
    jdbc.export_table(table, "jdbc:none", "flights", "stage", connect=connect, sleep=sleeps.append,
                      write_staging=lambda: None)
    assert sleeps == [2]
