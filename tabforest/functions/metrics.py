"""Error metrics as aggregate expressions, usable with any grouping in batch or streaming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabforest.functions.sql_text import quoted


def squared_error(prediction: str = "prediction", label: str = "label") -> Column:
    """Return the per-row squared error, or null if the prediction or label is null."""
    error = f"({quoted(prediction)} - {quoted(label)})"
    return F.expr(f"{error} * {error}")


def rmse(prediction: str = "prediction", label: str = "label") -> Column:
    """Return the RMSE over rows with a non-null prediction and label, or null if there are none."""
    return F.sqrt(F.avg(squared_error(prediction, label)))
