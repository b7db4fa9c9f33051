"""Exact nearest-neighbour search from geographic points to a bounded set of sites."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, get, lit, pandas_udf
from pyspark.sql.types import ArrayType

from starloom.session import create_small_df

# Sites are embedded in the query plan to avoid shuffling the points. Exceeding this limit raises an error.
MAX_SITES = 10_000
# Distances are quantized to a few micrometres so that floating-point noise doesn't break ties.
_STEPS_PER_UNIT = 1e12


class SiteIndex:
    """A searchable set of sites, each with a ``site_id`` and a non-null ``position`` (see ``functions.geo``)."""

    def __init__(self, sites: DataFrame):
        self._sites = [
            row.asDict(recursive=True)
            for row in sites.orderBy("site_id").limit(MAX_SITES + 1).collect()
        ]
        if len(self._sites) > MAX_SITES:
            raise ValueError(
                f"there are more than {MAX_SITES} sites, and every point would be compared with each"
            )
        self.frame = create_small_df(
            sites.sparkSession, (site.values() for site in self._sites), sites.schema
        )

    def with_nearest(self, points: DataFrame) -> DataFrame:
        """Add a ``nearest`` struct with all columns of the site closest to each point's ``position``.

        Ties are broken by lowest site id. The struct is null if the position is null or there are no sites.
        """
        site_vectors = [
            [site["position"][axis] for axis in "xyz"] for site in self._sites
        ]

        @pandas_udf("int")
        def nearest_index(positions: pd.DataFrame) -> pd.Series:
            x, y, z = (positions[axis].to_numpy(dtype=float) for axis in "xyz")
            best_indices = np.full(len(x), -1, dtype=np.int32)
            min_distances = np.full(len(x), np.inf)
            for index, (sx, sy, sz) in enumerate(site_vectors):
                distances = np.rint(
                    np.sqrt((x - sx) ** 2 + (y - sy) ** 2 + (z - sz) ** 2)
                    * _STEPS_PER_UNIT
                )
                best_indices[distances < min_distances] = index
                min_distances = np.minimum(distances, min_distances)
            return pd.Series(best_indices)

        sites_array = from_json(
            lit(json.dumps(self._sites)), ArrayType(self.frame.schema)
        )
        return points.withColumn("nearest", get(sites_array, nearest_index("position")))
