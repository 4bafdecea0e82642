"""Spark jobs that measure tipping by pickup zone and hour in taxi trip records.

The layers build on each other in this order:

``functions``  column expressions
``sources``    readers, writers and persisted tables
``operators``  DataFrame transformations
``models``     fitted estimates and predictions
``jobs``       batch jobs that read input paths and write output paths
``streaming``  jobs that update tables incrementally as files arrive
``plans``      predefined queries over a directory of named tables

The optional package ``llm`` prepares text corpora for training. No other package depends on it.
"""

__version__ = "0.2.0"
