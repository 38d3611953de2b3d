"""lexiscope: score web pages against a word list with Spark.

The library turns search phrases into links and downloaded pages, reduces
HTML to words, counts lexicon hits per page, phrase and country, keeps
restartable running totals with Structured Streaming, joins totals to map
coordinates and writes results to files, keyed tables or message topics.

Every operator is a ``DataFrame -> DataFrame`` function, usable on batch and
streaming DataFrames alike; I/O lives in ``sources`` and ``sinks``; ``plans``
wires operators into jobs that read a folder of tables; ``streaming`` runs the
restartable jobs.
"""

__all__ = ["schemas", "session"]
