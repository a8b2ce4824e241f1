"""SQL expressions for the log-gamma function and its first two derivatives, for positive doubles.

Each shifts its argument up using the recurrence relation, then applies Stirling's series.
"""

from __future__ import annotations

from functools import reduce

_SHIFT = 10

# The Bernoulli numbers of even index, from 2 to 12.
_BERNOULLI = {2: 1 / 6, 4: -1 / 30, 6: 1 / 42, 8: -1 / 30, 10: 5 / 66, 12: -691 / 2730}


def log_gamma(x: str) -> str:
    """Return a SQL expression for log-gamma at ``x``."""
    y = f"({x} + {_SHIFT})"
    series = _inverse_power_series(
        y, [b / (k * (k - 1)) for k, b in _BERNOULLI.items()]
    )
    correction = " * ".join(_shifted_terms(x))
    return f"(({y} - 0.5D) * ln({y}) - {y} + ln(2 * pi()) / 2 + {series} * {y} - ln({correction}))"


def digamma(x: str) -> str:
    """Return a SQL expression for the first derivative of log-gamma at ``x``."""
    y = f"({x} + {_SHIFT})"
    series = _inverse_power_series(y, [b / k for k, b in _BERNOULLI.items()])
    correction = " + ".join(f"1 / {term}" for term in _shifted_terms(x))
    return f"(ln({y}) - 0.5D / {y} - {series} - ({correction}))"


def trigamma(x: str) -> str:
    """Return a SQL expression for the second derivative of log-gamma at ``x``."""
    y = f"({x} + {_SHIFT})"
    series = _inverse_power_series(y, list(_BERNOULLI.values()))
    correction = " + ".join(f"1 / ({term} * {term})" for term in _shifted_terms(x))
    return f"((1 + 0.5D / {y} + {series}) / {y} + {correction})"


def _shifted_terms(x: str) -> list[str]:
    return [f"({x} + {offset})" for offset in range(_SHIFT)]


def _inverse_power_series(y: str, coefficients: list[float]) -> str:
    """Return SQL for the sum of the coefficients times y^-2, y^-4 and so on, in Horner form."""
    return reduce(
        lambda acc, coef: f"(({coef}D + {acc}) / ({y} * {y}))", coefficients[::-1], "0"
    )
