"""Textbook versions of the linear models on whole matrices, for the tests to compare the jobs with."""

import numpy as np


def fit_ridge(rows, features, penalty=10.0):
    """The intercept and the coefficients, as one vector, by least squares on rows augmented with the penalty."""
    extra = np.sqrt(penalty) * np.eye(len(features) + 1)[1:]
    return np.linalg.lstsq(
        np.vstack([design(rows, features), extra]),
        [*rows.revenue, *np.zeros(len(features))],
    )[0]


def fit_standardised(rows, features):
    """Least squares of minimum norm on standardised features, expressed on the raw ones."""
    x = rows[features].to_numpy(float)
    y = rows.revenue.to_numpy()
    scales = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    slopes = np.linalg.lstsq((x - x.mean(axis=0)) / scales, y - y.mean())[0] / scales
    return np.append(y.mean() - x.mean(axis=0) @ slopes, slopes)


def design(rows, features):
    """The features after a column of ones."""
    return np.column_stack([np.ones(len(rows)), rows[features].to_numpy(float)])


def forecast(rows, features, model):
    """A model's predictions, floored at 0."""
    return np.maximum(design(rows, features) @ model, 0)


def compute_error_metrics(actual, predicted):
    """MAE, RMSE and the MAPE over non-zero actuals; NaN where there is nothing to average."""
    actual = np.asarray(actual)
    misses = np.abs(actual - np.asarray(predicted))
    relative = misses[actual != 0] / np.abs(actual[actual != 0])
    return [
        _mean_or_nan(misses),
        np.sqrt(_mean_or_nan(misses**2)),
        100 * _mean_or_nan(relative),
    ]


def add_group_indicators(rows):
    """Add the indicators of groups 2 to 6, and give their names."""
    groups = {
        f"group_{number}": (rows.product_group == number).astype(int)
        for number in range(2, 7)
    }
    return rows.assign(**groups), list(groups)


def get_fold_start_dates(rows):
    """The first validation date of each of five expanding folds."""
    dates = sorted(set(rows.sale_date))
    return [dates[len(dates) - (5 - fold) * (len(dates) // 6)] for fold in range(5)]


def split_folds(rows):
    """The training and the validation rows of each fold."""
    starts = get_fold_start_dates(rows)
    for start, end in zip(starts, [*starts[1:], starts[0].max]):
        yield rows[rows.sale_date < start], rows[
            (rows.sale_date >= start) & (rows.sale_date < end)
        ]


def _mean_or_nan(values):
    return values.mean() if len(values) else np.nan
