"""gridcarbon: electricity consumption, grid production and caused emissions on Spark.

The library turns landed grid-production chunks and smart-meter pages into
typed, deduplicated time series (bronze -> silver), keeps a type-2 history of
emission factors, and reports consumption, cost, production, EV load and the
emissions caused by electricity use under four attribution models.

Layout:

* ``gridcarbon.sources``   explicit schemas, table and landing readers, sinks
* ``gridcarbon.functions`` column expressions (file names, time, power)
* ``gridcarbon.operators`` DataFrame -> DataFrame building blocks
* ``gridcarbon.plans``     named jobs, each ``(spark, base_dir) -> DataFrame``
* ``gridcarbon.streaming`` checkpointed Structured Streaming jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
