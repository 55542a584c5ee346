"""Sort orders for displaying reports.

Jobs return unsorted rows because sorting adds a shuffle that no downstream job needs. Each sort order is total and
puts subtotals after their detail rows, so the first rows of a sorted report are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

# A leading minus sign means descending.
REPORT_SORT_ORDERS = {
    "time_rollup": "-niveau annee mois jour_mois heure minute",
    "geo_drilldown": "rang",
    "rain_slice": "-congestion_moyenne condition_meteo impact_trafic tranche_horaire est_weekend",
    "day_hour_weather_cube": "jour_semaine heure nom_jour condition_meteo",
    "day_hour_grid": "jour_semaine heure nom_jour",
    "monthly_road_ranking": "annee mois rang_du_mois quartier axe_principal",
    "mart_road_congestion": "-indice_cong_moyen axe_principal quartier arrondissement",
    "mart_weather_impact": "-indice_cong_moyen condition_meteo impact_trafic coefficient_impact",
    "mart_week_profile": "jour_semaine heure",
    "district_road_leaderboards": "quartier rang",
    "week_profile_by_district": "quartier jour_semaine heure",
    "week_heatmap": "jour_semaine",
    "monthly_evolution": "annee mois",
    "map_points": "-congestion_moy lat lon nom_segment quartier arrondissement axe_principal type_route",
    "list_districts": "rang",
    "traffic_profile": "niveau_service",
}


def sort_report(report: DataFrame, job_name: str) -> DataFrame:
    """Sort a job's output if it has a configured sort order. Followed by a limit, this runs as a top-k query."""
    sort_keys = [
        _sort_key(sort_spec)
        for sort_spec in REPORT_SORT_ORDERS.get(job_name, "").split()
    ]
    return report.orderBy(sort_keys) if sort_keys else report


def _sort_key(sort_spec: str) -> Column:
    return (
        desc_nulls_last(sort_spec[1:])
        if sort_spec.startswith("-")
        else asc_nulls_last(sort_spec)
    )
