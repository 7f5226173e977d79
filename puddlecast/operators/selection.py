"""Choosing the classifier's features by how well they predict unseen months.

Every choice of features needs one model per judged month, which makes many small
models over the same rows.  They are fitted together by Newton's method: one pass
over the rows adds up the loss, gradient and curvature of all models, and the
driver takes the next step from these sums, whose size depends on the number of
models only.  A model has the objective of the shared classifier (see
:mod:`puddlecast.operators.model`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from puddlecast.operators.features import FEATURES
from puddlecast.operators.validation import CLASSES, judged_months

MAX_STEPS = 100
# A model is done when no slope of its mean loss is above this.
FLAT = 1e-9
SHAPE = (len(CLASSES), len(FEATURES) + 1)
SIZE = SHAPE[0] * SHAPE[1]


def feature_choices(features=FEATURES) -> list[tuple[str, ...]]:
    """All non-empty subsets, each in the given order."""
    return [c for n in range(1, len(features) + 1) for c in combinations(features, n)]


@dataclass
class MonthModel:
    """One choice's model of one month: a row of weights per class, intercept last."""

    features: tuple[str, ...]
    month: date
    known: np.ndarray  # which classes occur before the month
    weights: np.ndarray = field(default_factory=lambda: np.zeros(SHAPE))
    step: np.ndarray | None = None
    loss: float = np.inf
    done: bool = False

    def __post_init__(self):
        # Softmax scores are free up to a shift, so the first class has no intercept; with two classes
        # the model is binary and the first class has no weights at all.
        used = np.array([f in self.features for f in FEATURES] + [True])
        self.free = np.outer(self.known, used)
        first = np.flatnonzero(self.known)[0]
        self.free[first, -1] = False
        if self.known.sum() == 2:
            self.free[first] = False

    def advance(self, rows: float, loss: float, slope: np.ndarray, curve: np.ndarray) -> None:
        """Take the sums at the present weights and move on: a Newton step, or half the last one if it led uphill."""
        loss += 0.5 * float((self.weights[:, :-1] ** 2).sum())
        if self.step is not None and not loss <= self.loss + 1e-12 * abs(self.loss):
            self.step = self.step / 2
            self.weights = self.weights - self.step
            self.done = bool(np.abs(self.step).max() < 1e-12)
            return
        penalty = np.ones(SHAPE)
        penalty[:, -1] = 0
        free = self.free.ravel()
        slope = (slope.reshape(SHAPE) + penalty * self.weights).ravel()[free]
        self.loss = loss
        if np.abs(slope).max() <= FLAT * rows:
            self.done = True
            return
        curve = (curve.reshape(SIZE, SIZE) + np.diag(penalty.ravel()))[np.ix_(free, free)]
        self.step = np.zeros(SIZE)
        self.step[free] = np.linalg.lstsq(curve, -slope, rcond=None)[0]
        self.step = self.step.reshape(SHAPE)
        self.weights = self.weights + self.step


def _sums(rows: pd.DataFrame, model: MonthModel, curved: bool) -> np.ndarray:
    """Row count, loss and, if ``curved``, gradient and curvature of a model over rows of classes it knows."""
    x = np.column_stack([rows[FEATURES].to_numpy(float), np.ones(len(rows))])
    hit = rows["target"].to_numpy()[:, None] == np.array(CLASSES)
    scores = np.where(model.known, x @ model.weights.T, -np.inf)
    scores -= scores.max(axis=1, keepdims=True)
    logs = scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))
    chance = np.exp(logs)
    head = np.array([len(rows), -logs[hit].sum()])
    if not curved:
        return head
    curve = np.empty((SHAPE[0], SHAPE[1], SHAPE[0], SHAPE[1]))
    for a in range(SHAPE[0]):
        for b in range(SHAPE[0]):
            curve[a, :, b, :] = (x * (chance[:, a] * ((a == b) - chance[:, b]))[:, None]).T @ x
    return np.concatenate([head, ((chance - hit).T @ x).ravel(), curve.ravel()])


def model_sums(rows: DataFrame, models: list[MonthModel], unseen: bool = False) -> dict[int, np.ndarray]:
    """Each model's sums over the rows before its month, or with ``unseen`` the loss over the month's own rows.

    A task sends one row per model; these are added up by model before the driver reads them.
    """
    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            parts = {}
            for k, model in enumerate(models):
                if model.month not in parts:
                    mine = batch["month"] == model.month if unseen else batch["month"] < model.month
                    parts[model.month] = batch[mine & batch["target"].isin(np.array(CLASSES)[model.known])]
                part = parts[model.month]
                if len(part):
                    totals[k] = totals.get(k, 0) + _sums(part, model, not unseen)
        if totals:
            yield pd.DataFrame({"model": list(totals), "sums": list(totals.values())})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"model": parts["model"].iloc[:1], "sums": [np.sum(np.stack(parts["sums"]), axis=0)]})

    kind = "model int, sums array<double>"
    sums = (rows.select("month", "target", *FEATURES).mapInPandas(of_task, kind)
            .groupBy("model").applyInPandas(add, kind))
    return {k: np.array(values) for k, values in sums.collect()}


def fit_together(rows: DataFrame, models: list[MonthModel]) -> None:
    """Fit all models on the rows before their months; ``rows`` are read once per step."""
    for _ in range(MAX_STEPS):
        open_models = [m for m in models if not m.done]
        if not open_models:
            return
        for k, sums in model_sums(rows, open_models).items():
            open_models[k].advance(sums[0], sums[1], sums[2:2 + SIZE], sums[2 + SIZE:])
    raise ArithmeticError(f"a model did not settle within {MAX_STEPS} steps")


def feature_scores(rows: DataFrame) -> list[tuple[str, int, float | None, bool]]:
    """Per choice of features: its names, the rows scored, their mean log loss, and whether it is the best.

    ``rows`` are training rows with ``month`` and finite features, written or
    checkpointed.  Ties go to fewer features, then to the text order of the names.
    If no month can be judged, the losses are null and none is chosen.
    """
    choices = feature_choices()
    months = [m.month for m in judged_months(rows)]
    first = dict(rows.groupBy("target").agg({"month": "min"}).collect())
    models = [MonthModel(c, m, np.array([code in first and first[code] < m for code in CLASSES]))
              for m in months for c in choices]
    fit_together(rows, models)
    unseen = model_sums(rows, models, unseen=True) if models else {}
    totals = {c: np.zeros(2) for c in choices}
    for k, sums in unseen.items():
        totals[models[k].features] += sums
    losses = {c: loss / n for c, (n, loss) in totals.items() if n}
    best = min(losses, key=lambda c: (losses[c], len(c), ",".join(c)), default=None)
    return [(",".join(c), int(totals[c][0]), float(losses[c]) if c in losses else None, c == best) for c in choices]
