"""Build lag features from a time series, using actual values or recursive predictions.

An input vector holds the target day's flag, then the revenue and flag of each lag, newest first.
Storing the series as (revenue, flag) pairs, newest first, makes the lags a contiguous slice.
"""

from collections.abc import Callable

import numpy as np

from tillcast.rules import INPUT_WIDTH, LAGS


def _interleave_lags(revenue: np.ndarray, flags: np.ndarray) -> np.ndarray:
    pairs = np.stack([revenue[..., ::-1], flags[..., ::-1]], axis=-1)
    return pairs.reshape(*revenue.shape[:-1], 2 * revenue.shape[-1])


def build_complete_inputs(
    revenue: np.ndarray, flags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and input vectors of the days in one series with complete inputs.

    Missing values are represented as NaN.
    """
    day_idx = np.arange(LAGS, len(revenue))
    cumulative_missing = np.concatenate([[0], np.cumsum(np.isnan(revenue + flags))])
    day_idx = day_idx[
        cumulative_missing[day_idx + 1] == cumulative_missing[day_idx - LAGS]
    ]
    if not len(day_idx):
        return day_idx, np.empty((0, INPUT_WIDTH))
    windows = np.lib.stride_tricks.sliding_window_view(
        _interleave_lags(revenue, flags), INPUT_WIDTH
    )
    return day_idx, windows[2 * (len(revenue) - day_idx) - 1]


def forecast_recursively(
    predict: Callable[..., np.ndarray],
    revenue: np.ndarray,
    flags: np.ndarray,
    planned_flags: np.ndarray,
    lag_offset: int,
    per_run: bool = False,
) -> np.ndarray:
    """Forecast a batch of runs, feeding each prediction back into its run's history.

    Each array has one row per run. Shorter rows of `planned_flags` are padded with NaN, as are
    their predictions. The most recent `lag_offset` rows of history are skipped at each step.
    If `per_run` is true, `predict` also receives the run index of each input.
    """
    n_runs, horizon = planned_flags.shape
    history = np.hstack(
        [np.empty((n_runs, 2 * horizon)), _interleave_lags(revenue, flags)]
    )
    predictions = np.full(planned_flags.shape, np.nan)
    for step in range(horizon):
        active_runs = np.flatnonzero(~np.isnan(planned_flags[:, step]))
        history_start = 2 * (horizon - step)
        lag_start = history_start + 2 * lag_offset
        inputs = history[active_runs, lag_start - 1 : lag_start + 2 * LAGS]
        inputs[:, 0] = planned_flags[active_runs, step]
        predictions[active_runs, step] = (
            predict(inputs, active_runs) if per_run else predict(inputs)
        )
        history[:, history_start - 2] = predictions[:, step]
        history[:, history_start - 1] = planned_flags[:, step]
    return predictions
