"""Every job of the study by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelscope.plans import (
    cpi,
    deliveries,
    forecast,
    ingest,
    location,
    market,
    places,
    records,
    study,
    valuation,
)
from parcelscope.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # Price index
    "ingest_cpi_monthly": cpi.ingest_cpi_monthly,
    "annual_cpi_mean": cpi.annual_cpi_mean,
    "rebase_index": cpi.rebase_index,
    "cpi_inflation_rates": cpi.cpi_inflation_rates,
    "cpi_month_gaps": cpi.cpi_month_gaps,
    # Tax report ingestion and quality
    "ingest_tax_report": ingest.ingest_tax_report,
    "load_report_year": ingest.load_report_year,
    "tax_report_quality": ingest.tax_report_quality,
    "duplicate_assessment_keys": ingest.duplicate_assessment_keys,
    "zoning_class_counts": ingest.zoning_class_counts,
    "export_panel_csv": ingest.export_panel_csv,
    # Panel, reports and trends
    "exclude_zoning": valuation.exclude_zoning,
    "property_year_totals": valuation.property_year_totals,
    "valuation_panel": valuation.valuation_panel,
    "panel_anchor_2024": valuation.panel_anchor_2024,
    "carried_price_long": valuation.carried_price_long,
    "carried_price_2023": valuation.carried_price_2023,
    "pid_address_export": valuation.pid_address_export,
    "avg_price_by_year_built": valuation.avg_price_by_year_built,
    "area_price_report": valuation.area_price_report,
    "area_price_report_by_year": valuation.area_price_report_by_year,
    "price_summary_by_year": valuation.price_summary_by_year,
    "real_vs_carried_growth": valuation.real_vs_carried_growth,
    "carried_vs_actual_2023": valuation.carried_vs_actual_2023,
    "panel_gap_counts": valuation.panel_gap_counts,
    "yearly_value_change": valuation.yearly_value_change,
    "approx_median_by_year_built": valuation.approx_median_by_year_built,
    "approx_area_price_quartiles": valuation.approx_area_price_quartiles,
    "approx_distinct_properties_by_area": valuation.approx_distinct_properties_by_area,
    "carried_price_trend": valuation.carried_price_trend,
    "trend_fitted_values": valuation.trend_fitted_values,
    "trend_chart_sample": valuation.trend_chart_sample,
    "actual_price_trend": valuation.actual_price_trend,
    "actual_price_trend_by_area": valuation.actual_price_trend_by_area,
    "year_built_price_trend": valuation.year_built_price_trend,
    "neighbourhood_value_report": valuation.neighbourhood_value_report,
    "land_share_by_area": valuation.land_share_by_area,
    # Locating properties and transit distance
    "ingest_address_register": location.ingest_address_register,
    "ingest_transit_stations": location.ingest_transit_stations,
    "normalize_street": location.normalize_street,
    "split_geo_point": location.split_geo_point,
    "match_addresses": location.match_addresses,
    "unmatched_properties": location.unmatched_properties,
    "geocode_fallback": location.geocode_fallback,
    "locate_properties": location.locate_properties,
    "geocode_match_levels": location.geocode_match_levels,
    "register_repeated_addresses": location.register_repeated_addresses,
    "geocode_ambiguous_queries": location.geocode_ambiguous_queries,
    "nearest_station_distance": location.nearest_station_distance,
    "nearest_station_assignment": location.nearest_station_assignment,
    "station_catchment_summary": location.station_catchment_summary,
    "station_distance_correlation": location.station_distance_correlation,
    "area_distance_correlation": location.area_distance_correlation,
    "distance_price_trend": location.distance_price_trend,
    # Forest model
    "model_features": forecast.model_features,
    "train_valid_split": forecast.train_valid_split,
    "forest_validation_r2": forecast.forest_validation_r2,
    "forest_predict_2023": forecast.forest_predict_2023,
    "forest_forecast_2024": forecast.forest_forecast_2024,
    "holdout_predictions": forecast.holdout_predictions,
    "prediction_summary": forecast.prediction_summary,
    "prediction_error_by_area": forecast.prediction_error_by_area,
    "forest_feature_importance": forecast.forest_feature_importance,
    "forecast_ranges_2024": forecast.forecast_ranges_2024,
    "forecast_scorecard_2024": market.forecast_scorecard_2024,
    # Market
    "price_index_by_month_rebased": market.price_index_by_month_rebased,
    "improvement_year_effect": market.improvement_year_effect,
    "area_repeat_value_index": market.area_repeat_value_index,
    "quarantine_suspect_values": market.quarantine_suspect_values,
    "strata_building_history": market.strata_building_history,
    "interpolate_addresses": market.interpolate_addresses,
    "appraise_by_comparables": market.appraise_by_comparables,
    "area_median_confidence": market.area_median_confidence,
    "station_premium_model": market.station_premium_model,
    # Places and records over time
    "place_misspelt_addresses": places.place_misspelt_addresses,
    "value_clustering": places.value_clustering,
    "growth_districts": places.growth_districts,
    "station_effect_by_value_level": places.station_effect_by_value_level,
    "undominated_properties": places.undominated_properties,
    "settled_assessments": records.settled_assessments,
    "property_attribute_history": records.property_attribute_history,
    "value_and_tax_summary": records.value_and_tax_summary,
    "real_value_trend": records.real_value_trend,
    # Text in and out
    "load_text_deliveries": deliveries.load_text_deliveries,
    "load_undescribed_text": deliveries.load_undescribed_text,
    "export_study_csv": deliveries.export_study_csv,
    # Streaming
    "stream_ingest_tax_report": streams.stream_ingest_tax_report,
    "stream_area_averages": streams.stream_area_averages,
    "stream_duplicate_keys": streams.stream_duplicate_keys,
    "stream_value_jump_alerts": streams.stream_value_jump_alerts,
    "stream_locate_properties": streams.stream_locate_properties,
    # The whole study
    "valuation_study_run": study.valuation_study_run,
}
