"""syncwright: load, replicate and reconcile a keyed users table across a relational
source, a document store and a key-value store, keep the replicas current from a
change log with Structured Streaming, and parse and roll up raw activity events.

Entry points: ``syncwright.jobs.JOBS`` (named jobs of a session and a folder of
stored tables), ``python -m syncwright`` (command line), and the operators under
``syncwright.operators`` for DataFrames from any source.
"""

__version__ = "0.1.0"
