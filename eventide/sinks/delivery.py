"""Delivery to external services from the executors.

A *service* is any picklable callable taking a list of row dicts (one chunk).
It runs inside the tasks, next to the data; nothing is gathered on the
driver.  An exception from the service fails the task, Spark retries it, and
a streaming batch that still fails stops the query so that a restart from its
checkpoint replays the batch: delivery is at least once, never lossy.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from eventide.session import local_path

Service = Callable[[list[dict]], None]


def send_in_chunks(rows: Iterable, service: Service, chunk: int) -> int:
    """Buffer rows and hand them to ``service`` ``chunk`` at a time; flush the tail.

    Returns the number of rows delivered.
    """
    buf: list[dict] = []
    sent = 0
    for r in rows:
        buf.append(r.asDict() if hasattr(r, "asDict") else dict(r))
        if len(buf) >= chunk:
            service(buf)
            sent += len(buf)
            buf = []
    if buf:
        service(buf)
        sent += len(buf)
    return sent


def deliver_in_chunks(df: DataFrame, service: Service, chunk: int = 11,
                      slices: int | None = None) -> None:
    """Send every row of ``df`` to ``service`` in chunks of ``chunk`` per parallel slice;
    each slice flushes its last, smaller chunk."""
    src = df.repartition(slices) if slices else df
    src.foreachPartition(lambda rows: send_in_chunks(rows, service, chunk))


def deliver_batches(stream: DataFrame, service: Service, checkpoint: str, slices: int = 3,
                    chunk: int = 1, trigger: dict | None = None):
    """Deliver each micro-batch of a stream with ``slices`` parallel callers.

    The batch is spread over ``slices`` partitions and each calls ``service``
    with chunks of ``chunk`` rows.  A failure fails the batch; progress is only
    committed after every call returned, so a restart replays the batch.
    Returns the started query.
    """
    def one_batch(batch: DataFrame, batch_id: int) -> None:
        batch.repartition(slices).foreachPartition(lambda rows: send_in_chunks(rows, service, chunk))

    writer = stream.writeStream.foreachBatch(one_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


class FolderService:
    """A stand-in external service that records the chunks it receives as JSON-lines
    files in a folder every executor can reach (a shared mount).

    Every chunk gets a file of its own unless ``rows_per_file`` is larger: then the
    chunks of one caller are appended to the same file until that holds so many
    rows, and many small calls leave few files.  A call returns once its rows are
    in the file.  ``fail_after`` refuses calls when the folder holds so many files.

    Useful to audit deliveries: read the folder back with ``spark.read.json``.
    """

    def __init__(self, folder: str, fail_after: int | None = None, rows_per_file: int = 1):
        self.folder = folder
        self.fail_after = fail_after
        self.rows_per_file = rows_per_file
        self._open, self._rows = None, 0

    def __call__(self, chunk: list[dict]) -> None:
        path = local_path(self.folder)
        if self.fail_after is not None and os.path.isdir(path) and len(os.listdir(path)) >= self.fail_after:
            raise RuntimeError("service unavailable")
        text = "".join(json.dumps(row, default=str, ensure_ascii=False) + "\n" for row in chunk)
        if self._open is None:
            os.makedirs(path, exist_ok=True)
            name = os.path.join(path, f"chunk-{len(chunk):05d}-{uuid.uuid4().hex}.json")
            self._open, self._rows = open(name + ".tmp", "w", encoding="utf-8"), 0
            self._open.write(text)
            self._open.flush()
            os.replace(name + ".tmp", name)
        else:
            self._open.write(text)
            self._open.flush()
        self._rows += len(chunk)
        if self._rows >= self.rows_per_file:
            self._open.close()
            self._open = None
