"""Distributed locks for jobs that publish to the same table.

A lock is a view, which the catalog allows only one session to create. It is held only for the few
catalog statements of a commit, never while data is written, and readers ignore it. Locks are
leases: the next job removes a killed job's lock once it expires, and a job that has used half its
lease can no longer commit. Clock skew of less than half the lease is therefore tolerated.
"""

import logging
import time
from collections.abc import Callable
from contextvars import ContextVar
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from orderlens.scratch import make_unique_name
from orderlens.sources import catalog
from orderlens.sources.catalog import ROLE_PROPERTY, TableOwnershipError, TableRole

log = logging.getLogger(__name__)

LEASE_SECONDS = 900

_HOLDER = "orderlens.holder"
_EXPIRES = "orderlens.expires"
_POLL_SECONDS = 0.2
_MAX_ATTEMPTS = 3

_held_locks: ContextVar[tuple["Lock", ...]] = ContextVar("held_locks", default=())


class LeaseExpiredError(RuntimeError):
    """The lock was held so long that another job may acquire it. Nothing was committed."""


class ConcurrentWriteError(RuntimeError):
    """Another job replaced the data this job had read. Nothing was published."""


def retry_on_conflict[T](operation: Callable[[], T]) -> T:
    """Run ``operation``, retrying on ``ConcurrentWriteError`` for up to three attempts in total."""
    for _ in range(_MAX_ATTEMPTS - 1):
        try:
            return operation()
        except ConcurrentWriteError as error:
            log.warning("%s Starting over.", error)
    return operation()


class Lock:
    """Context manager for an exclusive lock on publishing ``table``. Reentrant within a thread."""

    def __init__(
        self, spark: SparkSession, table: str, seconds: float = LEASE_SECONDS
    ) -> None:
        self._spark = spark
        self._view = f"{table}__lock".lower()
        self._seconds = seconds
        self._holder = make_unique_name("job")
        self._deadline = 0.0

    def __enter__(self) -> Self:
        for held_lock in _held_locks.get():
            if held_lock._view == self._view:
                return held_lock
        try:
            while not self._create():
                self._wait()
        except BaseException:
            self._drop(self._holder)
            raise
        _held_locks.set((*_held_locks.get(), self))
        return self

    def __exit__(self, *exc_info: object) -> None:
        if self in _held_locks.get():
            _held_locks.set(
                tuple(lock for lock in _held_locks.get() if lock is not self)
            )
            self._drop(self._holder)

    def confirm(self) -> None:
        """Raise if half the lease has elapsed. Call just before the statement that commits."""
        if time.monotonic() >= self._deadline:
            raise LeaseExpiredError(
                f"{self._view} was held for over {self._seconds / 2} seconds."
            )

    def _create(self) -> bool:
        self._deadline = time.monotonic() + self._seconds / 2
        expires_at = time.time() + self._seconds
        properties = {
            ROLE_PROPERTY: TableRole.LOCK.name,
            _HOLDER: self._holder,
            _EXPIRES: expires_at,
        }
        properties_sql = ", ".join(
            f"'{name}' = '{value}'" for name, value in properties.items()
        )
        view = catalog.quote_identifier(self._view)
        try:
            self._spark.sql(
                f"CREATE VIEW {view} TBLPROPERTIES ({properties_sql}) AS SELECT 1 AS held"
            )
        except AnalysisException as error:
            # In a close race, the error comes from the metastore and uses its exception name.
            if any(
                marker in str(error)
                for marker in ("ALREADY_EXISTS", "AlreadyExistsException")
            ):
                return False
            raise
        return True

    def _wait(self) -> None:
        """Wait until the lock is released, removing it if it has expired.

        Removal takes a lock of its own, or a job could drop a lock that was just reacquired.
        """
        while properties := self._marks():
            if properties.get(ROLE_PROPERTY) != TableRole.LOCK.name:
                raise TableOwnershipError({self._view: TableRole.LOCK})
            if time.time() < float(properties[_EXPIRES]):
                time.sleep(_POLL_SECONDS)
                continue
            log.warning("Removing %s, which a job has left behind.", self._view)
            with Lock(self._spark, self._view):
                self._drop(properties[_HOLDER])

    def _drop(self, holder: str) -> None:
        if self._marks().get(_HOLDER) == holder:
            self._spark.sql(
                f"DROP VIEW IF EXISTS {catalog.quote_identifier(self._view)}"
            )

    def _marks(self) -> dict[str, str | None]:
        """Return the properties of the table with the lock's name; empty only if it does not exist."""
        if not catalog.exists(self._spark, self._view):
            return {}
        try:
            return {ROLE_PROPERTY: None} | catalog.get_table_properties(
                self._spark, self._view
            )
        except AnalysisException as error:
            if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
                return {}
            raise
