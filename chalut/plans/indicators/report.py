"""The tables of the report, each computed from a model for a reference date."""

from __future__ import annotations

from chalut.plans.indicators import activity, catches, economy, fleet, kpis, people

REPORT = {
    "kpi_themes": kpis.kpi_themes,
    "active_captains_by_year": people.active_captains_by_year,
    "captain_age_bands": people.captain_age_bands,
    "captain_sex_split": people.captain_sex_split,
    "captains_by_municipality": people.captains_by_municipality,
    "captain_experience": people.captain_experience,
    "captain_owner_groups": people.captain_owner_groups,
    "vessel_age_decades": fleet.vessel_age_decades,
    "vessel_motorisation": lambda m, ref: fleet.vessel_motorisation(m),
    "catches_by_month": lambda m, ref: catches.catches_by_month(m),
    "catches_by_species": lambda m, ref: catches.catches_by_species(m),
    "catches_by_product": lambda m, ref: catches.catches_by_product(m),
    "weight_by_zone": lambda m, ref: catches.weight_by_zone(m),
    "trips_by_month": lambda m, ref: activity.trips_by_month(m),
    "trip_duration_bands": lambda m, ref: activity.trip_duration_bands(m),
    "catch_per_trip_by_year": lambda m, ref: activity.catch_per_trip_by_year(m),
    "top_species_in_trips": lambda m, ref: activity.top_species_in_trips(m),
    "active_trips": activity.active_trips,
    "finances_by_year": lambda m, ref: economy.finances_by_year(m),
    "profit_quartiles": lambda m, ref: economy.profit_quartiles(m),
    "captain_profit_summary": lambda m, ref: economy.captain_profit_summary(m),
    "trip_profit_bands": lambda m, ref: economy.trip_profit_bands(m),
    "expenses_by_type": lambda m, ref: economy.expenses_by_type(m),
    "expense_trend_top5": lambda m, ref: economy.expense_trend_top5(m),
    "mean_expense_by_axis": lambda m, ref: economy.mean_expense_by_axis(m),
}
