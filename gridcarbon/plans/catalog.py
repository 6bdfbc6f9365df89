"""Named batch jobs of the library and the reference SQL that states their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridcarbon.plans import (accounting, bookkeeping, charging, bookkeeping_sql, emissions, emissions_sql, exports,
                              ingest, ingest_sql, refresh, reporting, reporting_sql)

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # landing -> bronze -> silver, factor history, merges, rejects
    "production_landing_to_bronze": ingest.production_landing_to_bronze,
    "production_bronze_to_silver": ingest.production_bronze_to_silver,
    "meter_landing_to_bronze": ingest.meter_landing_to_bronze,
    "consumption_bronze_to_silver": ingest.consumption_bronze_to_silver,
    "consumption_silver_latest": ingest.consumption_silver_latest,
    "factor_changes_to_bronze": ingest.factor_changes_to_bronze,
    "factor_history_scd2": ingest.factor_history_scd2,
    "active_factors": ingest.active_factors,
    "malformed_pages_quarantine": ingest.malformed_pages_quarantine,
    "rejected_readings": ingest.rejected_readings,
    "rescued_fields": ingest.rescued_fields,
    "production_update_if_newer": ingest.production_update_if_newer,
    "production_insert_if_absent": ingest.production_insert_if_absent,
    "production_upsert_latest": ingest.production_upsert_latest,
    "label_series": ingest.label_series,
    "snap_timestamps": ingest.snap_timestamps,
    # factors, intensity models, attribution
    "emissions_per_source": emissions.emissions_per_source,
    "emissions_per_source_as_of": emissions.emissions_per_source_as_of,
    "emission_timeline": emissions.emission_timeline,
    "daily_emissions_per_source": emissions.daily_emissions_per_source,
    "average_intensity": emissions.average_intensity,
    "merit_order_intensity": emissions.merit_order_intensity,
    "worst_emitter_intensity": emissions.worst_emitter_intensity,
    "local_intensity": emissions.local_intensity,
    "intensity_models_compare": emissions.intensity_models_compare,
    "readings_to_slots": emissions.readings_to_slots,
    "household_emissions_average": emissions.household_emissions_average,
    "household_emissions_merit_order": emissions.household_emissions_merit_order,
    "household_emissions_worst_emitter": emissions.household_emissions_worst_emitter,
    "household_emissions_local": emissions.household_emissions_local,
    "fleet_emissions_by_zone": emissions.fleet_emissions_by_zone,
    "ev_emissions_monthly": emissions.ev_emissions_monthly,
    "household_emissions_yearly": emissions.household_emissions_yearly,
    "intensity_hourly_profile": emissions.intensity_hourly_profile,
    # accounts and charging plans
    "month_close_revisions": accounting.month_close_revisions,
    "quarter_hour_attribution": accounting.quarter_hour_attribution,
    "market_price_benchmark": accounting.market_price_benchmark,
    "redispatch_emissions_effect": accounting.redispatch_emissions_effect,
    "next_day_intensity_forecast": charging.next_day_intensity_forecast,
    "ev_shift_savings": charging.ev_shift_savings,
    "ev_charging_sessions": charging.ev_charging_sessions,
    "consumer_exports": exports.consumer_exports,
    # reports
    "monthly_cost": reporting.monthly_cost,
    "monthly_totals": reporting.monthly_totals,
    "total_cost": reporting.total_cost,
    "consumption_by_period": reporting.consumption_by_period,
    "consumption_by_year": reporting.consumption_by_year,
    "month_slice": reporting.month_slice,
    "ev_household_split": reporting.ev_household_split,
    "meter_peak_power_monthly": reporting.meter_peak_power_monthly,
    "power_percentile_approx": reporting.power_percentile_approx,
    "hourly_load_profile": reporting.hourly_load_profile,
    "ingest_lag_report": reporting.ingest_lag_report,
    "cost_per_kwh_monthly": reporting.cost_per_kwh_monthly,
    "reading_gaps": reporting.reading_gaps,
    "resume_points": reporting.resume_points,
    "stale_first_versions": reporting.stale_first_versions,
    "redelivery_report": reporting.redelivery_report,
    "restricted_view": reporting.restricted_view,
    "distinct_meters_approx": reporting.distinct_meters_approx,
    "daily_production": reporting.daily_production,
    "monthly_production": reporting.monthly_production,
    "yearly_production": reporting.yearly_production,
    "generation_mix_daily": reporting.generation_mix_daily,
    "load_history": reporting.load_history,
    "revised_production_points": reporting.revised_production_points,
    # feed bookkeeping and audits
    "explode_chunk_index": bookkeeping.explode_chunk_index,
    "latest_chunks": bookkeeping.latest_chunks,
    "name_chunks": bookkeeping.name_chunks,
    "missing_chunks": bookkeeping.missing_chunks,
    "invalid_codes": bookkeeping.invalid_codes,
    "page_audit": bookkeeping.page_audit,
    "unwrap_meter_responses": bookkeeping.unwrap_meter_responses,
    "meter_response_sync": bookkeeping.meter_response_sync,
    "key_audit": bookkeeping.key_audit,
    "ingest_times": bookkeeping.ingest_times,
    # whole chain and published views
    "refresh_all_layers": refresh.refresh_all_layers,
    "publish_gold_views": refresh.publish_gold_views,
}

REFERENCE_SQL: dict[str, str] = {
    "production_landing_to_bronze": ingest_sql.PRODUCTION_LANDING_TO_BRONZE,
    "production_bronze_to_silver": ingest_sql.PRODUCTION_BRONZE_TO_SILVER,
    "meter_landing_to_bronze": ingest_sql.METER_LANDING_TO_BRONZE,
    "consumption_bronze_to_silver": ingest_sql.CONSUMPTION_BRONZE_TO_SILVER,
    "consumption_silver_latest": ingest_sql.CONSUMPTION_SILVER_LATEST,
    "factor_changes_to_bronze": ingest_sql.FACTOR_CHANGES_TO_BRONZE,
    "factor_history_scd2": ingest_sql.FACTOR_HISTORY_SCD2,
    "active_factors": ingest_sql.ACTIVE_FACTORS,
    "malformed_pages_quarantine": ingest_sql.MALFORMED_PAGES_QUARANTINE,
    "rejected_readings": ingest_sql.REJECTED_READINGS,
    "rescued_fields": ingest_sql.RESCUED_FIELDS,
    "production_update_if_newer": ingest_sql.PRODUCTION_UPDATE_IF_NEWER,
    "production_insert_if_absent": ingest_sql.PRODUCTION_INSERT_IF_ABSENT,
    "production_upsert_latest": ingest_sql.PRODUCTION_UPSERT_LATEST,
    "label_series": ingest_sql.LABEL_SERIES,
    "snap_timestamps": ingest_sql.SNAP_TIMESTAMPS,
    "emissions_per_source": emissions_sql.EMISSIONS_PER_SOURCE,
    "emissions_per_source_as_of": emissions_sql.EMISSIONS_PER_SOURCE_AS_OF,
    "emission_timeline": emissions_sql.EMISSION_TIMELINE,
    "daily_emissions_per_source": emissions_sql.DAILY_EMISSIONS_PER_SOURCE,
    "average_intensity": emissions_sql.AVERAGE_INTENSITY_SQL,
    "merit_order_intensity": emissions_sql.MERIT_ORDER_INTENSITY_SQL,
    "worst_emitter_intensity": emissions_sql.WORST_EMITTER_INTENSITY_SQL,
    "local_intensity": emissions_sql.LOCAL_INTENSITY_SQL,
    "intensity_models_compare": emissions_sql.INTENSITY_MODELS_COMPARE,
    "readings_to_slots": emissions_sql.READINGS_TO_SLOTS,
    "household_emissions_average": emissions_sql.HOUSEHOLD_EMISSIONS_AVERAGE,
    "household_emissions_merit_order": emissions_sql.HOUSEHOLD_EMISSIONS_MERIT_ORDER,
    "household_emissions_worst_emitter": emissions_sql.HOUSEHOLD_EMISSIONS_WORST_EMITTER,
    "household_emissions_local": emissions_sql.HOUSEHOLD_EMISSIONS_LOCAL,
    "fleet_emissions_by_zone": emissions_sql.FLEET_EMISSIONS_BY_ZONE,
    "ev_emissions_monthly": emissions_sql.EV_EMISSIONS_MONTHLY,
    "household_emissions_yearly": emissions_sql.HOUSEHOLD_EMISSIONS_YEARLY,
    "intensity_hourly_profile": emissions_sql.INTENSITY_HOURLY_PROFILE,
    "monthly_cost": reporting_sql.MONTHLY_COST,
    "monthly_totals": reporting_sql.MONTHLY_TOTALS,
    "total_cost": reporting_sql.TOTAL_COST,
    "consumption_by_period": reporting_sql.CONSUMPTION_BY_PERIOD,
    "consumption_by_year": reporting_sql.CONSUMPTION_BY_YEAR,
    "month_slice": reporting_sql.MONTH_SLICE,
    "ev_household_split": reporting_sql.EV_HOUSEHOLD_SPLIT,
    "meter_peak_power_monthly": reporting_sql.METER_PEAK_POWER_MONTHLY,
    "hourly_load_profile": reporting_sql.HOURLY_LOAD_PROFILE,
    "ingest_lag_report": reporting_sql.INGEST_LAG_REPORT,
    "cost_per_kwh_monthly": reporting_sql.COST_PER_KWH_MONTHLY,
    "reading_gaps": reporting_sql.READING_GAPS,
    "resume_points": reporting_sql.RESUME_POINTS,
    "stale_first_versions": reporting_sql.STALE_FIRST_VERSIONS,
    "redelivery_report": reporting_sql.REDELIVERY_REPORT,
    "restricted_view": reporting_sql.RESTRICTED_VIEW,
    "daily_production": reporting_sql.DAILY_PRODUCTION,
    "monthly_production": reporting_sql.MONTHLY_PRODUCTION,
    "yearly_production": reporting_sql.YEARLY_PRODUCTION,
    "generation_mix_daily": reporting_sql.GENERATION_MIX_DAILY,
    "load_history": reporting_sql.LOAD_HISTORY,
    "revised_production_points": reporting_sql.REVISED_PRODUCTION_POINTS,
    "explode_chunk_index": bookkeeping_sql.EXPLODE_CHUNK_INDEX,
    "latest_chunks": bookkeeping_sql.LATEST_CHUNKS,
    "name_chunks": bookkeeping_sql.NAME_CHUNKS,
    "missing_chunks": bookkeeping_sql.MISSING_CHUNKS,
    "invalid_codes": bookkeeping_sql.INVALID_CODES,
    "page_audit": bookkeeping_sql.PAGE_AUDIT,
    "key_audit": bookkeeping_sql.KEY_AUDIT,
    "ingest_times": bookkeeping_sql.INGEST_TIMES,
    "refresh_all_layers": emissions_sql.HOUSEHOLD_EMISSIONS_AVERAGE,
}
