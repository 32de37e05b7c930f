"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process.

A restaurant seats the ``c`` customers of a dish at ``t`` tables, and each table draws its dish from
the parent distribution. Predictions depend only on these counts, so the sampler draws them and
marginalises out the table assignments (Teh, 2006; Buntine and Hutter, 2010). With discount ``d``
and strength ``s``, a restaurant with ``C`` customers at ``T`` tables has the likelihood

    s (s + d) ... (s + (T - 1) d) / (s (s + 1) ... (s + C - 1)) * product of S(c, t) parent(dish)^t

where ``S`` is a generalised Stirling number. The numerator is a moment of an auxiliary gamma
variable. Given that variable, the dishes are independent and can be resampled in separate tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike

from tierwise.llm.support import arrays

DISCOUNTS = np.arange(1, 20) / 20
STRENGTHS = 2.0 ** np.arange(-2, 25)
MAX_TABULATED_CUSTOMERS = 256

_MAX_CANDIDATES = 64
_REFINEMENT = 16
_DISH_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PitmanYorPrior:
    """Discount and strength hyperparameters shared by all restaurants at one level."""

    discount: float = 0.75
    strength: float = 1.0

    def new_table_weight(self, table_counts: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised probability of opening a new table."""
        return self.strength + self.discount * table_counts

    def draw_new_table_weight(
        self, rng: np.random.Generator, table_counts: np.ndarray
    ) -> np.ndarray:
        """Sample the gamma variable that decouples the dishes; its mean is ``new_table_weight``."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + table_counts
        )

    def predict(
        self, dish_counts: Sequence, restaurant_counts: Sequence, parent_prob: ArrayLike
    ) -> np.ndarray:
        """Return a dish's probability, given (customers, tables) for it and for its restaurant."""
        (customers, tables), (total_customers, total_tables) = (
            dish_counts,
            restaurant_counts,
        )
        weight = (
            customers
            - self.discount * tables
            + self.new_table_weight(total_tables) * parent_prob
        )
        return weight / (self.strength + total_customers)


def sample_table_counts(
    rng: np.random.Generator,
    discount: float,
    customer_counts: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sample each dish's table count ``t`` in proportion to ``S(customers, t) weight^t``.

    Up to 64 customers, every candidate is evaluated. Above that, a sample from 64 evenly spaced
    candidates is refined on successively finer grids, which keeps frequent dishes cheap.
    """
    table_counts = np.ones_like(customer_counts)
    to_sample = np.flatnonzero(customer_counts > 1)
    for dishes in np.split(
        to_sample, range(_DISH_BATCH_SIZE, len(to_sample), _DISH_BATCH_SIZE)
    ):
        stride = -(-customer_counts[dishes] // _MAX_CANDIDATES)
        grid_start = 1 + rng.integers(stride)
        while len(dishes):
            grid_sizes = np.minimum(
                (customer_counts[dishes] - grid_start) // stride + 1, _MAX_CANDIDATES
            )
            dish_indices = arrays.parent_indices(grid_sizes)
            candidates = grid_start[dish_indices] + stride[
                dish_indices
            ] * arrays.concat_ranges(0, grid_sizes)
            log_weights = log_stirling(
                discount, customer_counts[dishes][dish_indices], candidates
            )
            log_weights += candidates * np.log(weights[dishes])[dish_indices]
            table_counts[dishes] = candidates[
                _sample_categorical(rng, log_weights, grid_sizes)
            ]

            dishes = dishes[stride > 1]
            stride = -(-stride[stride > 1] // _REFINEMENT)
            steps_down = np.minimum(
                (table_counts[dishes] - 1) // stride, _MAX_CANDIDATES // 2
            )
            grid_start = table_counts[dishes] - stride * steps_down
    return table_counts


def dish_log_likelihood(
    customer_counts: np.ndarray, table_counts: np.ndarray
) -> np.ndarray:
    """Return the dish term of the log likelihood on the ``DISCOUNTS`` by ``STRENGTHS`` grid."""
    grouped = pa.table({"c": customer_counts, "t": table_counts}).group_by(
        ["c", "t"], use_threads=False
    )
    c, t, count = (
        column.to_numpy() for column in grouped.aggregate([([], "count_all")]).columns
    )
    by_discount = [log_stirling(discount, c, t) @ count for discount in DISCOUNTS]
    return np.outer(by_discount, np.ones(len(STRENGTHS)))


def restaurant_log_likelihood(
    customer_counts: np.ndarray, table_counts: np.ndarray
) -> np.ndarray:
    """Return the restaurant term of the log likelihood on the same grid as the dish term."""

    def sum_log_rising_factorials(
        starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        distinct, count = np.unique(lengths, return_counts=True)
        return (
            _log_gamma(starts[..., None] + distinct) @ count
            - _log_gamma(starts) * count.sum()
        )

    discounts = DISCOUNTS[:, None]
    log_numerator = (
        sum_log_rising_factorials(STRENGTHS / discounts, table_counts)
        + np.log(discounts) * table_counts.sum()
    )
    return log_numerator - sum_log_rising_factorials(STRENGTHS, customer_counts)


def sample_prior(
    rng: np.random.Generator, log_likelihood: np.ndarray
) -> PitmanYorPrior:
    """Sample a level's discount and strength, assuming a uniform prior over the grid."""
    perturbed = log_likelihood + rng.gumbel(size=log_likelihood.shape)
    row, column = divmod(int(np.argmax(perturbed)), len(STRENGTHS))
    return PitmanYorPrior(float(DISCOUNTS[row]), float(STRENGTHS[column]))


def log_stirling(
    discount: float, customer_counts: np.ndarray, table_counts: np.ndarray
) -> np.ndarray:
    """Return ``log S``: exact up to ``MAX_TABULATED_CUSTOMERS``, then a saddle point estimate."""
    indices = np.minimum(customer_counts, MAX_TABULATED_CUSTOMERS), np.minimum(
        table_counts, MAX_TABULATED_CUSTOMERS
    )
    values = _stirling_table(discount)[indices]
    is_large = customer_counts > MAX_TABULATED_CUSTOMERS
    values[is_large] = _log_stirling_saddle_point(
        discount, customer_counts[is_large], table_counts[is_large]
    )
    return values


@cache
def _stirling_table(discount: float) -> np.ndarray:
    table = np.full((MAX_TABULATED_CUSTOMERS + 1, MAX_TABULATED_CUSTOMERS + 1), -np.inf)
    np.fill_diagonal(table, 0)
    for c in range(1, MAX_TABULATED_CUSTOMERS):
        t = np.arange(1, c + 1)
        existing_table_term = table[c, t] + np.log(c - discount * t)
        table[c + 1, t] = np.logaddexp(table[c, t - 1], existing_table_term)
    return table


def _log_stirling_saddle_point(
    discount: float, c: np.ndarray, t: np.ndarray
) -> np.ndarray:
    """Approximate ``log S`` with the saddle point method.

    ``S`` is ``c! / (t! d^t)`` times the coefficient of ``z^c`` in ``(1 - (1 - z)^d)^t``.
    """
    logits, log_means = _saddle_grid(discount)
    log_z, log_mass, _, variance = _tilted_moments(
        discount, np.interp(np.log(c / t), log_means, logits)
    )
    # The 1/6 correction keeps the approximation accurate when t is close to c.
    log_coefficient = (
        t * log_mass - c * log_z - np.log(2 * np.pi * (t * variance + 1 / 6)) / 2
    )
    return (
        _log_gamma(c + 1) - _log_gamma(t + 1) - t * np.log(discount) + log_coefficient
    )


@cache
def _saddle_grid(discount: float) -> tuple[np.ndarray, np.ndarray]:
    logits = np.sinh(np.linspace(np.arcsinh(-25), np.arcsinh(350), 8192))
    return logits, np.log(_tilted_moments(discount, logits)[2])


def _tilted_moments(discount: float, logits: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return ``log z`` and the log mass, mean and variance of table size tilted by ``z^size``."""
    log_z = -np.logaddexp(0, -logits)
    log_one_minus_z = -np.logaddexp(0, logits)
    log_mass = np.log(-np.expm1(discount * log_one_minus_z))
    mean = discount * np.exp(log_z + (discount - 1) * log_one_minus_z - log_mass)
    return log_z, log_mass, mean, mean * (1 + (1 - discount) * np.exp(logits) - mean)


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log gamma with Stirling's series, shifted by six for accuracy to nine decimals."""
    x = values + 6.0
    series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    shift_factor = values * (x - 5) * (x - 4) * (x - 3) * (x - 2) * (x - 1)
    return (
        (x - 0.5) * np.log(x)
        - x
        + np.log(2 * np.pi) / 2
        + series
        - np.log(shift_factor)
    )


def _sample_categorical(
    rng: np.random.Generator, log_weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sample one element per list in proportion to its weight, and return the flat indices."""
    bounds = arrays.lengths_to_bounds(lengths)
    weights = np.exp(
        log_weights - np.repeat(np.maximum.reduceat(log_weights, bounds[:-1]), lengths)
    )
    cumulative = np.concatenate([[0], np.cumsum(weights)])
    thresholds = cumulative[bounds[:-1]] + rng.random(len(lengths)) * np.diff(
        cumulative[bounds]
    )
    return np.minimum(np.searchsorted(cumulative, thresholds, "right"), bounds[1:]) - 1
