"""Structured Streaming jobs over the catalog's logs.

Each job reads a table as a file stream, keeps its progress in a checkpoint under the shared
folder, and writes an exactly-once sink: the file sink commits each micro-batch once, and
``foreachBatch`` sinks write each batch to a folder named by its batch id, so a retried batch
replaces its own output. A stopped job restarts from its checkpoint without loss or
duplicates.
"""
