"""Fault injection helpers that simulate job crashes and task failures."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tierflow.sources.table import Log, Table


class Stopped(Exception):
    """Raised to simulate a job's process being killed."""


class FaultInjector:
    """Aborts the next write to selected tables after writing the files but before publishing."""

    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self._doomed: set[str] = set()
        for table_cls in (Table, Log):
            monkeypatch.setattr(table_cls, "publish", self._or_stop(table_cls.publish))

    def _or_stop(self, publish):
        def publish_or_raise(table: Table | Log, *args, **kwargs) -> int:
            if table.path in self._doomed:
                self._doomed.remove(table.path)
                raise Stopped(table.path)
            return publish(table, *args, **kwargs)

        return publish_or_raise

    def stop_before_publishing(self, path: str) -> None:
        self._doomed.add(path)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task at the end of its first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is made to fail for the test")

    return df.mapInArrow(fail_once, df.schema)
