"""eventide: event-stream analytics as Spark DataFrame operators.

The package turns raw event feeds (broker records, socket lines, files and
relational tables) into typed tables and runs sequence detection, windowed,
running and stateful aggregates, window joins, routing and delivery on them.
Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's own relational operators, so Catalyst plans it and it scales out
with the cluster.

Sub-packages:

* ``sources``   -- table and stream readers plus parsers for each raw feed
* ``functions`` -- Column expressions: tokenizers, strict casts, JSON helpers
* ``operators`` -- ordered scans, running aggregates, windows, joins, patterns
* ``sinks``     -- delivery to files, databases, topics and external services
* ``plans``     -- the named jobs that combine the above over the feed tables
* ``streaming`` -- checkpointed Structured Streaming forms of the jobs
"""

__version__ = "0.1.0"
