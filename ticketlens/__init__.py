"""ticketlens: exploratory analysis of large parking-ticket feeds on Apache Spark.

The package is organised by what a piece of code works on:

* ``ticketlens.functions`` -- column expressions (date parsing, clock hours, time and season bins).
* ``ticketlens.operators`` -- column-agnostic ``DataFrame -> DataFrame`` operators
  (profiling, cleaning, frequencies and rankings, pricing, versions, sketches, time series).
* ``ticketlens.sources`` -- the ticket tables and the raw CSV export.
* ``ticketlens.plans`` -- the ticket analyses, one function per question, each taking
  ``(spark, data_dir, ...)`` and returning a lazy DataFrame.
* ``ticketlens.streaming`` -- Structured Streaming jobs over the live feed and export files.

Nothing here collects data to the driver; callers decide when to run an action.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
