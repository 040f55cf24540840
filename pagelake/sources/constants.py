"""Site constants as a driver-side dictionary.

``sites`` is a fixed dimension table (one row per site label, about a dozen
rows), so reading it once on the driver is bounded; the values then enter
plans as literals.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pagelake.sources import tables as S

# Upper bound on the sites table; it describes sites, not data, and never grows with it.
MAX_SITES = 1000


_CACHE: dict[tuple, dict] = {}


def site_constants(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """Site label -> its constants; read once per session and input folder."""
    key = (spark.sparkContext.applicationId, S.table_path(root, "sites"))
    if key not in _CACHE:
        rows = S.sites(spark, root).limit(MAX_SITES + 1).collect()
        if len(rows) > MAX_SITES:
            raise ValueError("sites table is larger than a dimension table should be")
        _CACHE[key] = {r["site"]: r.asDict() for r in rows}
    return _CACHE[key]
