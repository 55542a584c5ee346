"""City-specific warehouse configuration."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Warehouse-wide settings. Keywords that map roads to districts are in the ``district_rules`` table.

    Attributes:
        first_day, last_day: inclusive date range of the calendar. Measurements outside it are rejected.
        fallback_district, fallback_borough: defaults for roads that match no keyword.
        default_vehicle, default_sensor: codes of the dimension members assigned to rows from measurement files.
        strict_labels: require an exact match between weather labels and event subtypes. Measurement files
            omit accents, so this rejects every line whose subtype is stored with an accent.
    """

    first_day: date = date(2022, 1, 1)
    last_day: date = date(2026, 12, 31)
    fallback_district: str = "Ville"
    fallback_borough: str = "Ville 5e"
    default_vehicle: str = "INCONNU"
    default_sensor: str = "SIM_PYTHON"
    strict_labels: bool = False


DEFAULT_SETTINGS = Settings()
