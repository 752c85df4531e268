"""shelfsync: warehouse inventory snapshot sync on Spark.

Warehouses upload batch-level stock snapshots.  shelfsync ingests the uploads,
keeps the current stock collection, finds each warehouse's newest unexported
snapshot, keeps the article and warehouse dimensions of a star schema in step
with the source, and reconciles a daily stock fact table: inserting and
updating volumes, zeroing articles that vanished, and reloading warehouses
whose articles arrived late.

Every operator is a pure function from DataFrames to DataFrames and works on
all warehouses at once; only :mod:`shelfsync.sources.store` and
:mod:`shelfsync.streaming` touch storage.
"""

__version__ = "0.1.0"
