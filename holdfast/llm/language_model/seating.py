"""Sampling of seating arrangements for the Pitman-Yor Chinese restaurant process.

Predictions depend on a seating arrangement only through the number of tables serving each dish, so only those
counts are sampled (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). Every draw is a
deterministic function of a key, so results are reproducible across tasks and retries.
"""

import numpy as np

from holdfast.llm.support.arrays import mix64, run_offsets

MAX_EXACT_CUSTOMERS = 256


def sample_new_table_weights(
    table_counts: np.ndarray, discount: float, strength: float, keys: np.ndarray
) -> np.ndarray:
    """Sample each restaurant's weight for opening a new table, with mean ``strength + discount * table_counts``.

    Conditioned on this auxiliary gamma variable, a restaurant's dishes are independent and can be sampled in
    separate tasks. The gamma draw uses the Wilson-Hilferty transformation.
    """
    shape = strength / discount + table_counts
    return (
        discount
        * shape
        * np.maximum(
            1 - 1 / (9 * shape) + _sample_normal(keys) / np.sqrt(9 * shape), 1e-3
        )
        ** 3
    )


def sample_table_counts(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float, keys: np.ndarray
) -> np.ndarray:
    """Sample the number of tables for each dish, reseating all of its customers at once.

    A new table has the dish's weight, and a table with ``n`` customers has weight ``n - discount``. The probability
    of ``t`` tables is therefore proportional to ``weight ** t`` times a generalized Stirling number. Dishes with
    more than ``MAX_EXACT_CUSTOMERS`` customers use the asymptotic normal approximation.
    """
    table_counts = np.minimum(customer_counts, 1)
    log_stirling = _log_stirling_table(discount)
    exact_indices = np.flatnonzero(
        (customer_counts > 1) & (customer_counts <= MAX_EXACT_CUSTOMERS)
    )
    exact_indices = exact_indices[
        np.argsort(customer_counts[exact_indices].astype(np.uint16), kind="stable")
    ]
    for group in np.split(exact_indices, run_offsets(customer_counts[exact_indices]))[
        1:-1
    ]:
        candidate_counts = np.arange(1, customer_counts[group[0]] + 1)
        logits = log_stirling[len(candidate_counts), candidate_counts, None] + np.outer(
            candidate_counts, np.log(weights[group])
        )
        cumulative_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
        table_counts[group] = 1 + (
            cumulative_weights < _sample_uniform(keys[group]) * cumulative_weights[-1]
        ).sum(axis=0)
    is_large = customer_counts > MAX_EXACT_CUSTOMERS
    mean, variance = _saddle_point_moments(
        customer_counts[is_large], weights[is_large], discount
    )
    table_counts[is_large] = np.clip(
        np.rint(mean + np.sqrt(variance) * _sample_normal(keys[is_large])),
        1,
        customer_counts[is_large],
    )
    return table_counts


def _log_stirling_table(discount: float) -> np.ndarray:
    table = np.full((MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf)
    np.fill_diagonal(table, 0.0)
    for n in range(1, MAX_EXACT_CUSTOMERS):
        log_existing_weights = np.log(n - discount * np.arange(1, n + 1))
        prev_row = table[n]
        table[n + 1, 1 : n + 1] = np.logaddexp(
            prev_row[:n], prev_row[1 : n + 1] + log_existing_weights
        )
    return table


def _saddle_point_moments(
    customer_counts: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the table count's mean and variance, bisecting for the exponential tilt that seats all customers."""
    low = np.full(len(customer_counts), -40.0)
    high = np.full(len(customer_counts), 40.0)
    for _ in range(40):
        mid = (low + high) / 2
        odds = np.exp(mid)
        decay = (1 + odds) ** -discount
        first_table_customers = (1 - discount) * odds
        other_customers = weights * odds * decay
        overshoots = 1 + first_table_customers + other_customers > customer_counts
        low = np.where(overshoots, low, mid)
        high = np.where(overshoots, mid, high)
    other_tables = weights / discount * (1 - decay)
    customer_variance = other_customers * (
        1 + first_table_customers
    ) + first_table_customers * (1 + odds)
    return 1 + other_tables, np.maximum(
        other_tables - other_customers**2 / customer_variance, 0
    )


def _sample_uniform(keys: np.ndarray) -> np.ndarray:
    return ((mix64(keys) >> 12) + 0.5) / 2**52


def _sample_normal(keys: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(_sample_uniform(keys))) * np.cos(
        2 * np.pi * _sample_uniform(mix64(keys))
    )
