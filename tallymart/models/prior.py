"""Fit a Dirichlet prior to histograms by maximum likelihood.

The frequency of each count, per label and for the totals, is a sufficient statistic for the
Dirichlet-multinomial likelihood. Spark computes these frequencies exactly in one pass, and each
iteration is one aggregation over the frequency table that returns three sums per label.

The iteration follows T. Minka, "Estimating a Dirichlet distribution" (2000).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.models.gamma import digamma, log_gamma, trigamma
from tallymart.operators.histograms import COUNTS, TOTAL
from tallymart.workspace import materialized

_CONVERGENCE_TOLERANCE = 1e-10

# Approximate rounding error that one histogram contributes to the gradient.
_ROUNDING_TOLERANCE = 1e-14

# The weights diverge if the likelihood has no finite maximum; stop once their sum leaves this range.
_WEIGHT_LIMITS = (1e-9, 1e12)


class ConvergenceError(ArithmeticError):
    """The weights did not converge within the iteration limit."""


class _LikelihoodState(NamedTuple):
    """The log-likelihood at given weights, with its gradient and Hessian in log-weight space."""

    weights: np.ndarray
    likelihood: float
    gradient: np.ndarray
    hessian: np.ndarray


def fit_prior(
    histograms: DataFrame, num_labels: int, max_steps: int = 200
) -> list[float]:
    """Return the maximum-likelihood weight (concentration parameter) of each label.

    A label that never occurs has weight 0. If there is no finite maximum, return the weights at
    which the likelihood stops improving measurably.
    """
    weights = np.zeros(num_labels)
    counts_df = histograms.selectExpr(
        f"posexplode(concat({COUNTS}, array({TOTAL}))) AS (slot, n)"
    )
    with materialized(
        counts_df.filter("n > 0").groupBy("slot", "n").count()
    ) as freq_df:
        if support_rows := sorted(freq_df.groupBy("slot").sum("count").collect()):
            slots, support = np.array(support_rows).T
            weights[slots[:-1]] = _maximize_likelihood(
                freq_df, slots, support, max_steps
            )
    return weights.tolist()


def _maximize_likelihood(
    freq_df: DataFrame, slots: np.ndarray, support: np.ndarray, max_steps: int
) -> np.ndarray:
    state = _evaluate_likelihood(freq_df, slots, support[:-1] / support[-1])
    min_sum, max_sum = _WEIGHT_LIMITS
    for _ in range(max_steps):
        step = _newton_step(state)
        stationary = np.all(
            np.abs(state.gradient) <= _ROUNDING_TOLERANCE * support[-1] * state.weights
        )
        if (
            stationary
            or np.abs(step).max() < _CONVERGENCE_TOLERANCE
            or not min_sum < state.weights.sum() < max_sum
        ):
            return state.weights

        # Backtrack on large steps only: near the maximum, likelihood rounding error exceeds the gain.
        candidate = _evaluate_likelihood(freq_df, slots, state.weights * np.exp(step))
        while np.abs(step).max() > 0.01 and candidate.likelihood < state.likelihood:
            step /= 2
            candidate = _evaluate_likelihood(
                freq_df, slots, state.weights * np.exp(step)
            )
        state = candidate
    raise ConvergenceError(f"The prior did not settle in {max_steps} steps")


def _evaluate_likelihood(
    freq_df: DataFrame, slots: np.ndarray, weights: np.ndarray
) -> _LikelihoodState:
    """Compute the log-likelihood and its derivatives from per-slot sums of f(w + n) - f(w).

    The slot after the last label holds the histogram totals.
    """
    slot_weights = np.zeros(slots[-1] + 1)
    slot_weights[slots] = np.append(weights, weights.sum())
    gamma_funcs = (log_gamma, digamma, trigamma)
    aggs = [F.expr(f"sum(count * ({f('(w + n)')} - {f('w')}))") for f in gamma_funcs]
    sums_df = (
        freq_df.withColumn("w", F.lit(slot_weights.tolist())[F.col("slot")])
        .groupBy("slot")
        .agg(*aggs)
    )
    _, log_gammas, digammas, trigammas = np.array(sorted(sums_df.collect())).T

    gradient = weights * (digammas[:-1] - digammas[-1])
    hessian = (
        np.diag(gradient + weights**2 * trigammas[:-1])
        - np.outer(weights, weights) * trigammas[-1]
    )
    return _LikelihoodState(
        weights, log_gammas[:-1].sum() - log_gammas[-1], gradient, hessian
    )


def _newton_step(state: _LikelihoodState) -> np.ndarray:
    """Return a bounded Newton step in log-weight space, forcing the Hessian to be negative definite."""
    eigenvalues, eigenvectors = np.linalg.eigh(state.hessian)
    step = eigenvectors @ (
        eigenvectors.T @ state.gradient / np.maximum(np.abs(eigenvalues), 1e-12)
    )
    return step / max(1.0, np.abs(step).max())
