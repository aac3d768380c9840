"""One run at a time for work on shared storage, across threads and applications."""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from ..session import folder_names

_CREATING = threading.Lock()


def _create(storage, file) -> bool:
    """Create ``file`` unless it exists; whether this call created it."""
    with _CREATING:  # Local disks check and create in two steps.
        try:
            return storage.createNewFile(file)
        except Exception:
            if storage.exists(file):  # Another run was quicker.
                return False
            raise


@contextmanager
def exclusive(spark: SparkSession, path: str, renew: float = 10.0, patience: float = 60.0) -> Iterator[None]:
    """Hold ``path`` while the block runs; other runs that ask for it wait.

    The holder is whoever created the newest numbered file in the folder
    ``{path}_claims``. It renews the file every ``renew`` seconds and removes it
    at the end. A file left alone for ``patience`` seconds belongs to a run that
    died; the next run then creates the number after it.
    """
    jvm, folder = spark._jvm, f"{path.rstrip('/')}_claims"
    storage = jvm.org.apache.hadoop.fs.Path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    storage.mkdirs(jvm.org.apache.hadoop.fs.Path(folder))

    def changed(number: int) -> int | None:
        try:
            return storage.getFileStatus(jvm.org.apache.hadoop.fs.Path(f"{folder}/{number}")).getModificationTime()
        except Exception:  # Its holder has just removed it.
            return None

    seen, since = None, time.monotonic()
    while True:
        newest = max((int(name) for name in folder_names(spark, folder) if name.isdigit()), default=0)
        state = (newest, changed(newest) if newest else None)
        if state != seen:
            seen, since = state, time.monotonic()
        if not newest or time.monotonic() - since > patience:
            mine = jvm.org.apache.hadoop.fs.Path(f"{folder}/{newest + 1}")
            if _create(storage, mine):
                break
        time.sleep(0.2)

    done = threading.Event()

    def keep() -> None:
        while not done.wait(renew):
            storage.setTimes(mine, int(time.time() * 1000), -1)

    keeper = threading.Thread(target=keep, daemon=True)
    keeper.start()
    try:
        yield
    finally:
        done.set()
        keeper.join()
        storage.delete(mine, False)
