"""How well the condition classifier predicts months that it has not seen.

For each calendar month a model is fitted on all earlier rows and judged on the
month's own.  What the months need to know about each other, their rows per
class, is a small table; the models' weights are joined to the rows by month, so
all months are judged in one pass.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puddlecast.functions.labels import CODES
from puddlecast.operators import model as M
from puddlecast.operators.features import FEATURES
from puddlecast.operators.scoring import INTERCEPT

CLASSES = sorted(CODES.values())


class Month(NamedTuple):
    """A month to be judged, with the number of earlier rows and their commonest class."""

    month: date
    train_rows: int
    commonest: int


def judged_months(rows: DataFrame) -> list[Month]:
    """The months whose earlier rows hold two classes or more; ``rows`` have ``month`` and ``target``.

    What is read to the driver is one number per month and class.
    """
    counts = {}
    for month, target, n in rows.groupBy("month", "target").count().collect():
        counts.setdefault(month, {})[target] = n
    seen, found = dict.fromkeys(CLASSES, 0), []
    for month in sorted(counts):
        if sum(n > 0 for n in seen.values()) >= 2:
            found.append(Month(month, sum(seen.values()), max(CLASSES, key=lambda c: (seen[c], -c))))
        for target, n in counts[month].items():
            seen[target] += n
    return found


def _weight(code: int, term: str) -> str:
    return f"weight_{code}_{term}"


def model_row(model: M.LinearModel) -> dict[str, float | None]:
    """A model's weights by column name; null where the model does not know the class."""
    return {_weight(code, term): float(model.weight(code, term)) if code in model.classes else None
            for code in CLASSES for term in (INTERCEPT, *FEATURES)}


def class_scores(features=FEATURES) -> dict[int, Column]:
    """The score of each class from joined weights, null for unknown classes."""
    return {code: sum((F.col(_weight(code, f)) * F.col(f) for f in features), F.col(_weight(code, INTERCEPT)))
            for code in CLASSES}


def month_models(rows: DataFrame, features=FEATURES) -> list[tuple[Month, M.LinearModel]]:
    """Each judged month with the model fitted on all rows before it."""
    return [(month, M.fit(rows.where(F.col("month") < F.lit(month.month)), features).linear)
            for month in judged_months(rows)]


def with_month(training_rows: DataFrame) -> DataFrame:
    """The rows whose features are all finite, with the first day of their month."""
    return M.feature_rows(training_rows, FEATURES).withColumn("month", F.trunc("date", "month"))


def forward_validation(training_rows: DataFrame, features=FEATURES) -> DataFrame:
    """Per month: how a model fitted on all earlier rows does on the month's rows.

    Rows with a null or NaN feature are left out, and so are months whose earlier
    rows hold fewer than two classes.  Returns ``month``, ``train_rows``,
    ``test_rows``, ``accuracy``, ``baseline`` (the accuracy of always naming the
    commonest earlier class) and ``log_loss`` (over rows whose class occurred
    before; null if there are none).  ``training_rows`` are read once per month,
    so they should be written or checkpointed.
    """
    spark = training_rows.sparkSession
    rows = with_month(training_rows)
    names = [_weight(code, term) for code in CLASSES for term in (INTERCEPT, *FEATURES)]
    models = [(*month, *model_row(model).values()) for month, model in month_models(rows, features)]
    table = spark.createDataFrame(models, "month date, train_rows bigint, commonest int, "
                                          + ", ".join(f"{name} double" for name in names))
    scores = class_scores(features)
    best = F.greatest(*scores.values())
    predicted = F.coalesce(*(F.when(score == F.col("best"), F.lit(code)) for code, score in scores.items()))
    own = F.coalesce(*(F.when(F.col("target") == code, score) for code, score in scores.items()))
    total = sum((F.coalesce(F.exp(score - F.col("best")), F.lit(0.0)) for score in scores.values()), F.lit(0.0))
    return (rows.join(F.broadcast(table), "month").withColumn("best", best)
            .groupBy("month", "train_rows")
            .agg(F.count("*").alias("test_rows"),
                 F.avg((predicted == F.col("target")).cast("double")).alias("accuracy"),
                 F.avg((F.col("commonest") == F.col("target")).cast("double")).alias("baseline"),
                 F.avg(F.col("best") + F.ln(total) - own).alias("log_loss")))
