"""Statements of the relational sink (no database is started in the tests)."""

import pytest

from transitlake.sinks.jdbc import (
    copy_staged_sql,
    create_date_index_sql,
    create_raw_table_sql,
    delete_date_sql,
    quote,
    swap_staged,
)


def test_delete_quotes_the_date_column_and_takes_a_parameter():
    assert delete_date_sql("dwh.transfers") == 'DELETE FROM dwh.transfers WHERE "ingest_date" = ?'
    assert delete_date_sql("t", q="`") == "DELETE FROM t WHERE `ingest_date` = ?"


def test_copy_names_every_column():
    sql = copy_staged_sql("t", "t_staging_1", ["from_stop_id", "ingest_date"])
    assert sql == 'INSERT INTO t ("from_stop_id", "ingest_date") SELECT "from_stop_id", "ingest_date" FROM t_staging_1'


def test_raw_ddl_follows_the_raw_schema():
    sql = create_raw_table_sql("stops", "raw.stops")
    assert sql.startswith('CREATE TABLE raw.stops ("stop_id" VARCHAR(200), "stop_code" VARCHAR(200)')
    assert '"stop_desc" TEXT' in sql and '"stop_lon" NUMERIC(38,18)' in sql
    assert '"location_type" SMALLINT' in sql and sql.endswith('"ingest_date" DATE)')
    assert create_date_index_sql("raw.stops") == 'CREATE INDEX raw_stops_ingest_date_idx ON raw.stops ("ingest_date")'
    assert quote('a"b') == '"a""b"'


class FakeConnection:
    """A scripted stand-in for a JDBC connection, made up for the test: it logs what the sink does."""

    def __init__(self, fail_on=None):
        self.log, self.fail_on = [], fail_on

    def getMetaData(self):
        return self

    def getIdentifierQuoteString(self):
        return '"'

    def setAutoCommit(self, flag):
        self.log.append(("autocommit", flag))

    def prepareStatement(self, sql):
        self.log.append(("prepare", sql))
        return self

    def setDate(self, i, value):
        self.log.append(("date", value))

    def executeUpdate(self):
        self._maybe_fail("DELETE")
        self.log.append(("delete",))
        return 1

    def createStatement(self):
        return self

    def execute(self, sql):
        self._maybe_fail(sql.split()[0])
        self.log.append(("execute", sql))

    def close(self):
        pass

    def commit(self):
        self.log.append(("commit",))

    def rollback(self):
        self.log.append(("rollback",))

    def _maybe_fail(self, verb):
        if self.fail_on == verb:
            raise RuntimeError(f"{verb} failed")


def test_swap_deletes_and_inserts_in_one_transaction():
    conn = FakeConnection()
    swap_staged(conn, "t", "t_staging_1", ["a", "ingest_date"], "2026-03-09")
    steps = [x[0] if x[0] != "execute" else x[1].split()[0] for x in conn.log]
    assert steps == ["autocommit", "prepare", "date", "delete", "INSERT", "commit", "autocommit", "DROP"]
    assert conn.log[0] == ("autocommit", False) and conn.log[1][1] == 'DELETE FROM t WHERE "ingest_date" = ?'


@pytest.mark.parametrize("verb", ["DELETE", "INSERT"])
def test_a_failed_swap_rolls_back_and_drops_the_staging_table(verb):
    conn = FakeConnection(fail_on=verb)
    with pytest.raises(RuntimeError):
        swap_staged(conn, "t", "t_staging_1", ["a"], "2026-03-09")
    assert ("commit",) not in conn.log and ("rollback",) in conn.log
    assert conn.log[-1] == ("execute", "DROP TABLE t_staging_1")
