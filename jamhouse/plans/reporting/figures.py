"""Named, rounded metrics for OLAP reports, defined as column expressions over aggregated facts."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jamhouse.functions.numeric import percent
from jamhouse.operators.totals import rounded_mean

# The two ``heures_`` metrics count 5-minute facts, not hours. The names are kept because they are already published.
METRICS: dict[str, Callable[[], Column]] = {
    "nb_mesures": lambda: col("facts"),
    "congestion_moyenne": lambda: rounded_mean("index", 3),
    "congestion_max": lambda: F.round("index_max", 3),
    "vitesse_moy_kmh": lambda: rounded_mean("speed", 1),
    "vitesse_min_kmh": lambda: F.round("speed_min", 1),
    "delai_moy_min": lambda: rounded_mean("delay", 2),
    "delai_total_min": lambda: col("delay_sum"),
    "longueur_bouchon_moy": lambda: rounded_mean("queue", 3),
    "volume_total": lambda: col("volume_sum"),
    "nb_incidents": lambda: col("incidents"),
    "heures_bloquees": lambda: col("blocked"),
    "heures_saturees": lambda: col("saturated"),
    "pct_temps_sature": lambda: percent(col("saturated"), col("facts"), 2),
}


def metric_columns(*names: str, **aliases: str) -> list[Column]:
    """Return the metric columns for ``names``, followed by those passed as ``alias=metric_name``."""
    return [
        METRICS[name]().alias(alias)
        for alias, name in [*zip(names, names), *aliases.items()]
    ]
