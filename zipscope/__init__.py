"""zipscope: ZIP-level livability profiles and price forecasts on Apache Spark.

The library turns raw public tables (ZIP boundaries, census, population slices,
property sales with precinct crime counts, service requests, food stores,
bike and subway stations, Medicare charges and health facilities) into one
livability row per ZIP code, ranks ZIPs by a user's preferences and forecasts
next year's price per square foot with a cross-validated random forest.

Layout:
  sources/    declared input schemas, loaders and sinks
  functions/  column expressions (ZIP normalisation, numeric text, haversine)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs and one function per published table
  streaming/  incremental versions of the service-request jobs
"""

__version__ = "0.1.0"
