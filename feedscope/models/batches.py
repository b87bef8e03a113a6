"""Convert batches of array columns to matrices for model fitting, and the results back to columns."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


def fit_column(
    fit_fn: Callable[..., dict[str, np.ndarray]], schema: str, *series: Column | str
) -> Column:
    """Return a struct column with the result of `fit_fn`, which takes one (series, days) matrix per array column."""

    def fit_batch(*columns: pd.Series) -> pd.DataFrame:
        lengths = columns[0].map(len)
        results = []
        for rows in lengths.groupby(lengths).indices.values():
            fitted = fit_fn(
                *(np.stack(column.iloc[rows]).astype(float) for column in columns)
            )
            results.append(
                pd.DataFrame(
                    {name: list(values) for name, values in fitted.items()}, index=rows
                )
            )
        return pd.concat(results).sort_index()

    return pandas_udf(fit_batch, schema)(*series)
