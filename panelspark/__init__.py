"""panelspark: lazy Spark jobs for stock-factor panels.

A factor panel has one row per (date, instrument) with factor exposures and
forward returns.  The package cleans vendor deliveries, splits panels by
calendar year, fits and applies outlier bounds, scores return forecasts
cross-sectionally, builds factor portfolios and trains return models, all as
DataFrame transformations that Spark plans and distributes.
"""

__version__ = "0.1.0"
