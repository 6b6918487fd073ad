"""metroscope: regional housing and company analytics on Spark.

The library reshapes and gap-fills home price series, stacks company records
from several sources and matches them to city housing data, summarises
company size against housing cost by bracket and region, and ranks metro
areas by a weighted opportunity score and by how closely firm formation
tracks house prices.

Every job is a lazy DataFrame plan built from Spark SQL expressions, so
Catalyst prunes columns, pushes filters into the Parquet scans and plans the
shuffles; no row-at-a-time Python runs in the hot path.
"""

__version__ = "0.4.0"
