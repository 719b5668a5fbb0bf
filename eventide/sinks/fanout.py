"""One stream feeding several sinks: database tables and a search index."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sinks.delivery import send_in_chunks


def index_documents(rows: DataFrame) -> DataFrame:
    """Search-index documents ``{"name": ..., "count": ...}`` with both fields as strings."""
    return rows.select(F.to_json(F.struct(F.col("name").cast("string").alias("name"),
                                          F.col("count").cast("string").alias("count"))).alias("doc"))


def bulk_lines(docs: list[dict], index: str) -> str:
    """A search-index bulk request body: an action line and a source line per document."""
    out = []
    for d in docs:
        out.append(json.dumps({"index": {"_index": index}}))
        out.append(d["doc"])
    return "\n".join(out) + "\n"


def deliver_fanout(routed: DataFrame, table_writers: dict[str, Callable[[DataFrame], None]],
                   index_sender: Callable[[str], None] | None, index: str = "names",
                   chunk: int = 500) -> None:
    """Write one batch of ``sink, name, count`` rows to every sink, reading it once.

    The batch is persisted, each table sink gets its rows through its writer
    (for example :func:`eventide.sinks.jdbc.append_jdbc`), the ``index`` rows
    are sent as bulk requests from the executors, then the batch is released.
    """
    routed.persist()
    try:
        for sink, write in table_writers.items():
            write(routed.filter(F.col("sink") == sink).select("name", "count"))
        if index_sender is not None:
            docs = index_documents(routed.filter(F.col("sink") == "index"))
            docs.foreachPartition(
                lambda rows: send_in_chunks(rows, lambda c: index_sender(bulk_lines(c, index)), chunk))
    finally:
        routed.unpersist()
