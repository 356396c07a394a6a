"""weekcast: weekly demand forecasting and sales-and-operations planning on Spark.

The library turns raw delivery-note lines into a dense product-by-ISO-week
panel, derives leakage-safe features, classifies demand patterns
(Syntetos-Boylan), produces statistical and MLlib forecasts, chooses a method
per product and reports accuracy, intervals and financial impact.  Every step
is a DataFrame -> DataFrame function so that Catalyst plans the whole job.
"""

from weekcast.config import ForecastConfig

__all__ = ["ForecastConfig"]
