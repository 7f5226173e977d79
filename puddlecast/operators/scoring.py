"""Linear condition scoring as plain column expressions.

A model is a table of ``(class_code, term, weight)`` rows; a class's score is
its intercept plus the sum of weight times feature.  The highest score wins
and ties go to the lowest class code.  A null in any feature the model lists
gives a null class.

The weight table is bounded by classes times terms, so it is read to the
driver once (its size is checked) and turned into expressions: scoring then
runs inside whole-stage code generation, with no Python and no join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puddlecast.functions.labels import CODES, code_to_label
from puddlecast.operators.features import FEATURES

INTERCEPT = "intercept"
# Largest weight table accepted: a model is a few classes times a few terms.
MAX_WEIGHT_ROWS = 1024


@dataclass(frozen=True)
class LinearModel:
    """Per-class intercepts and feature weights; ``features`` in scoring order."""

    features: tuple[str, ...]
    classes: tuple[int, ...]
    weights: dict  # (class_code, term) -> weight

    def weight(self, code: int, term: str) -> float:
        return self.weights.get((code, term), 0.0)

    def rows(self) -> list[tuple[int, str, float]]:
        """(class_code, term, weight) for every class and term, intercept first."""
        return [(c, t, float(self.weight(c, t)))
                for c in self.classes for t in (INTERCEPT, *self.features)]


def model_from_rows(rows, feature_order=FEATURES) -> LinearModel:
    """Build a model from (class_code, term, weight) rows; copies are collapsed."""
    weights: dict = {}
    for code, term, weight in rows:
        key = (int(code), term)
        if key in weights and weights[key] != weight:
            raise ValueError(f"conflicting weights for class {code}, term {term!r}")
        weights[key] = float(weight)
    unknown = {t for _, t in weights if t != INTERCEPT and t not in feature_order}
    if unknown:
        raise ValueError(f"unknown model terms: {sorted(unknown)}")
    used = tuple(f for f in feature_order if any(t == f for _, t in weights))
    classes = tuple(sorted({c for c, _ in weights}))
    if not classes:
        raise ValueError("the model has no classes")
    return LinearModel(used, classes, weights)


def load_fixed_model(condition_weights: DataFrame, model_id: str) -> LinearModel:
    """Read one fixed model from the ``condition_weights`` table."""
    rows = (condition_weights.where(F.col("model_id") == model_id)
            .select("class_code", "term", "weight").distinct()
            .limit(MAX_WEIGHT_ROWS + 1).collect())
    if len(rows) > MAX_WEIGHT_ROWS:
        raise ValueError(f"model {model_id!r} has more than {MAX_WEIGHT_ROWS} weights")
    if not rows:
        raise ValueError(f"no weights for model {model_id!r}")
    return model_from_rows([(r.class_code, r.term, r.weight) for r in rows])


def class_scores(model: LinearModel) -> list[Column]:
    """One score expression per class, terms added in a fixed order."""
    scores = []
    for code in model.classes:
        expr = F.lit(model.weight(code, INTERCEPT))
        for feat in model.features:
            w = model.weights.get((code, feat))
            if w is not None:
                expr = expr + F.lit(w) * F.col(feat)
        scores.append(expr)
    return scores


def predicted_class(model: LinearModel) -> Column:
    """The winning class code (ties to the lowest), null if a used feature is null."""
    scores = class_scores(model)
    codes = model.classes
    if len(codes) == 1:
        pick = F.lit(codes[0])
    else:
        pick = None
        for i, code in enumerate(codes[:-1]):
            later = scores[i + 1:]
            best_later = later[0] if len(later) == 1 else F.greatest(*later)
            cond = scores[i] >= best_later
            pick = F.when(cond, F.lit(code)) if pick is None else pick.when(cond, F.lit(code))
        pick = pick.otherwise(F.lit(codes[-1]))
    any_null = F.lit(False)
    for feat in model.features:
        any_null = any_null | F.col(feat).isNull()
    return F.when(~any_null, pick).cast("int")


def score(features: DataFrame, model: LinearModel) -> DataFrame:
    """Add ``prediction`` and ``prediction_label`` to feature rows."""
    return (features.withColumn("prediction", predicted_class(model))
            .withColumn("prediction_label", code_to_label(F.col("prediction"))))


def drying_outlook(ahead: DataFrame, model: LinearModel) -> DataFrame:
    """Per station, after how many days without rain the model first calls the track dry.

    ``ahead`` has the features of the newest day (``ahead`` 0) and of dry days
    after it.  A null or NaN feature gives no class for its day.  ``dry_after`` and
    ``dry_on`` are null if no day is dry.
    """
    known = ahead.withColumns({f: F.nanvl(F.col(f), F.lit(None).cast("double")) for f in model.features})
    scored = known.withColumn("prediction", predicted_class(model))
    return (scored.groupBy("station_id", "date")
            .agg(F.max(F.when(F.col("ahead") == 0, F.col("prediction"))).alias("prediction"),
                 F.min(F.when(F.col("prediction") == CODES["Dry"], F.col("ahead"))).alias("dry_after"))
            .select("*", F.date_add("date", F.col("dry_after")).alias("dry_on")))
