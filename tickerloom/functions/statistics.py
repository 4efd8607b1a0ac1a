"""Statistical aggregates that give exact results for constant series.

Spark's ``corr`` raises in ANSI mode if either column is constant, and merging partial moments can leave
a constant series with a tiny nonzero variance. These aggregates detect constant series by comparing min and max.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_variance(value: Column | str) -> Column:
    """Return whether a group has more than one distinct non-null value, or null if it has none."""
    return F.max(value) > F.min(value)


def sample_stddev(value: Column | str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, exactly 0 for a constant series."""
    return F.when(has_variance(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def pearson(x: Column | str, y: Column | str) -> Column:
    """Return the Pearson correlation, or null if either column is constant. Both must be null on the same rows."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variance(x) & has_variance(y), coefficient)
