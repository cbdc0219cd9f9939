"""gridflux: hourly power-grid, weather and natural-gas analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function that keeps the
series identity (respondent, fuel, station, region, ...) as data, so one plan
serves any number of series.  ``gridflux.plans`` composes operators into the
named jobs; ``gridflux.sources`` reads and writes the landed feeds.
"""

__version__ = "0.1.0"
