"""Row counts collected as observed metrics, to avoid an extra scan."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


class RowCounter:
    """Counts the rows matching a condition during an action that fully scans ``rows``."""

    def __init__(self, df: DataFrame, condition: Column) -> None:
        self._matching = df.filter(condition)
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.count_if(condition).alias("count"))

    def count(self) -> int:
        """Return the count, blocking until the first action on ``rows`` completes."""
        try:
            return self._observation.get["count"]
        except (KeyError, Py4JJavaError):
            # The observation is lost when Spark prunes an empty part of the plan.
            return self._matching.count()
