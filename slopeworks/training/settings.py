"""Training hyperparameters: learning rate schedules, update rules and stopping criteria."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

UpdateRule = Callable[[np.ndarray, np.ndarray, float, float], np.ndarray]
"""Maps ``(weights, gradient, reg_constant, rate)`` to new weights. Excludes the intercept."""

Schedule = Callable[["Settings", int], float]
"""Maps the settings and a 1-based step number to that step's learning rate."""


def entrywise(rule: UpdateRule) -> UpdateRule:
    """Mark an update rule as element-wise. A zero weight with a zero gradient must stay zero.

    Only such rules can be applied to part of a model, or to a batch of models at once.
    """
    rule.entrywise = True
    return rule


@entrywise
def plain_step(weights, gradient, reg_constant, rate):
    return weights - rate * gradient


@entrywise
def l2_step(weights, gradient, reg_constant, rate):
    """Apply a gradient step with the ridge penalty ``reg_constant * sum(w**2) / 2``."""
    return weights - rate * (gradient + reg_constant * weights)


@entrywise
def l1_step(weights, gradient, reg_constant, rate):
    """Apply a proximal gradient step with the lasso penalty ``reg_constant * sum(abs(w))``."""
    return soft_threshold(weights - rate * gradient, rate * reg_constant)


@entrywise
def elastic_net_step(weights, gradient, reg_constant, rate):
    """Apply a step with both L1 and L2 penalties, each weighted by the full ``reg_constant``."""
    return soft_threshold(
        l2_step(weights, gradient, reg_constant, rate), rate * reg_constant
    )


@entrywise
def nonnegative_step(weights, gradient, reg_constant, rate):
    """Apply an unregularized gradient step, then clip negative weights to 0."""
    return np.maximum(weights - rate * gradient, 0.0)


def soft_threshold(weights: np.ndarray, threshold: float) -> np.ndarray:
    """Shrink each weight towards 0 by ``threshold``, stopping at exactly 0.0 (never -0.0)."""
    return weights - np.clip(weights, -threshold, threshold) + 0.0


PENALTIES: dict[str, UpdateRule] = {"none": plain_step, "l1": l1_step, "l2": l2_step}

SCHEDULES: dict[str, Schedule] = {
    "constant": lambda settings, t: settings.step_size,
    "inv_sqrt": lambda settings, t: settings.step_size / math.sqrt(t),
    # Xu, "Towards Optimal One Pass Large Scale Learning with Averaged Stochastic Gradient Descent".
    "power": lambda settings, t: (
        settings.step_size
        * np.power(
            1.0 + settings.reg_constant * settings.step_size * t, -settings.decay
        )
    ),
}


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for a training run. Invalid values raise ``ValueError``.

    Attributes:
        step_size: The base learning rate, scaled by the schedule.
        max_iterations: The number of steps, or the maximum if ``threshold`` is set.
        threshold: Stop once the relative change in loss falls below this value.
        penalty: ``none``, ``l1``, ``l2`` or a custom :data:`UpdateRule`.
        reg_constant: Regularization strength. Used by ``power`` even without a penalty.
        schedule: ``constant``, ``inv_sqrt``, ``power`` or a custom :data:`Schedule`.
        decay: The exponent of the ``power`` schedule. Negative values increase the learning rate.
    """

    step_size: float = 0.1
    max_iterations: int = 10
    threshold: float | None = None
    penalty: str | UpdateRule = "none"
    reg_constant: float = 0.0001
    schedule: str | Schedule = "inv_sqrt"
    decay: float = 0.75

    def __post_init__(self) -> None:
        for name, supported in (("penalty", PENALTIES), ("schedule", SCHEDULES)):
            choice = getattr(self, name)
            if not callable(choice) and choice not in supported:
                raise ValueError(
                    f"unknown {name} {choice!r}; choose from {', '.join(supported)}"
                )
        for name in ("step_size", "reg_constant", "decay", "threshold"):
            if not math.isfinite(getattr(self, name) or 0):
                raise ValueError(f"{name} must be finite")
        if self.step_size <= 0:
            raise ValueError("step_size must be positive")
        if self.reg_constant < 0:
            raise ValueError("reg_constant must not be negative")
        if self.max_iterations < 1:
            raise ValueError("max_iterations must be at least 1")

    @property
    def is_entrywise(self) -> bool:
        return getattr(PENALTIES.get(self.penalty, self.penalty), "entrywise", False)

    def step(self, model, gradient, iteration: int):
        """Return the updated model for step ``iteration``, given the gradient at ``model``."""
        rule = PENALTIES.get(self.penalty, self.penalty)
        with np.errstate(all="ignore"):
            rate = SCHEDULES.get(self.schedule, self.schedule)(self, iteration)
            return model.moved(
                gradient, rate, lambda w, g: rule(w, g, self.reg_constant, rate)
            )

    def loss_still_moves(self, previous_loss, new_loss):
        """Return whether the absolute relative loss change meets the threshold. False for NaN."""
        with np.errstate(all="ignore"):
            relative_change = (
                np.abs(np.subtract(previous_loss, new_loss)) / previous_loss
            )
        return np.greater(previous_loss, 0) & (relative_change >= self.threshold)
