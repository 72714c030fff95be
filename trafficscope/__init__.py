"""trafficscope: web-traffic analytics on Spark DataFrames.

Loads inconsistent CSV and spreadsheet exports of a web analytics tool into one
typed traffic table, filters it like a report sidebar (dates, devices,
countries, channels, title search), and computes headline figures, trends,
rankings, data-quality profiles and k-means page segments with recommended
actions.  Every operation is a function from DataFrame(s) to DataFrame, so the
results compose with any other Spark job.
"""

__version__ = "0.1.0"
