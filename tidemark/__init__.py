"""tidemark: event analytics on Spark for access logs, orders, metric lines, logins and topics.

The package is organised by what a data team touches:

* ``sources``   -- declared schemas and readers for tables, text files and streams;
* ``functions`` -- column expressions (text splitting, line parsing, time rendering);
* ``operators`` -- DataFrame-to-DataFrame steps (dedup, running aggregates, windows,
  lateness, patterns, sketches, caller-supplied logic);
* ``plans``     -- the batch jobs, one function per query, each taking the folder of tables;
* ``streaming`` -- the same jobs on Structured Streaming, with checkpoints and restart;
* ``sinks``     -- table, JDBC, key-value and topic writers.
"""

__version__ = "0.1.0"
