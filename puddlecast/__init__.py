"""puddlecast: rain-gauge readings to ground-condition predictions, on Spark.

The library ingests gauge readings in batch or as a stream, totals them per
station and UTC day, merges late and corrected days into a versioned history,
derives trailing-window features, joins them to hand-reported track states,
fits a shared classifier with Spark MLlib and publishes each station's current
condition as a report table.  Every operator is a DataFrame-to-DataFrame
function keyed by ``station_id``.
"""

__version__ = "0.1.0"
