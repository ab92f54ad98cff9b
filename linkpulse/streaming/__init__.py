"""Continuous jobs on Structured Streaming.

One ingest job (ingest) reads the report topic, drops repeated records, decodes the
others and writes down the stream time that each record saw: the largest event time,
all links together, of the records that had arrived by then. The window, status and
episode jobs (reports) read what it wrote. Windows read their records from there once
they close; open outages are written down by each batch for the next one.

Whether a record is late is judged by its own stream time, never by the micro-batch it
came in. The stream time after each batch follows as a row of its own, the clock row,
which closes windows.
"""
