"""parcelscope: property-valuation analytics on Spark.

From yearly tax assessments, a monthly consumer price index, an address
register, geocoder answers and transit stations, the package builds
multi-year value panels, carries values forward by inflation, reports by
area and construction year, locates properties, measures distance to the
nearest station, fits and tests linear trends and forecasts next year's
values with a random forest.  Every step is a DataFrame operator that runs
distributed; the jobs in ``parcelscope.plans`` compose them.
"""

__version__ = "0.2.0"
