"""Registry of all jobs by name, listed in the order a study would run them."""

from airloom.plans import (
    boosted_forecasts,
    diagnostics,
    dimensions,
    exploration,
    features,
    imputation,
    indicators,
    linear_forecasts,
    panel,
    preprocessing,
    readings,
    serving,
    sparse_forecasts,
    splits,
    study,
    weather,
    weather_models,
)
from airloom.streaming import forecasts as live_forecasts
from airloom.streaming import monitors
from airloom.streaming import readings as live_readings
from airloom.streaming import weather as live_weather

JOBS = {
    job.__name__: job
    for job in (
        readings.readings_clean,
        readings.readings_quarantine,
        readings.readings_sorted_export,
        readings.outcome_value_counts,
        readings.readings_sample,
        weather.commune_centroids,
        weather.weather_request_batches,
        weather.weather_response_expand,
        weather.weather_refetch_list,
        weather.weather_resume_load,
        weather.weather_revision_upsert,
        dimensions.land_cover_dimension,
        dimensions.electricity_dimension,
        dimensions.transport_dimension,
        dimensions.land_share_closure,
        dimensions.decimal_comma_round_trip,
        dimensions.empty_column_drop,
        indicators.socio_indicators,
        indicators.energy_indicators,
        indicators.sheet_cells_long,
        indicators.crosswalk_coverage,
        indicators.sheet_null_profile,
        indicators.housing_gap_rows,
        panel.weather_panel,
        panel.merged_panel,
        panel.panel_null_triage,
        panel.static_dynamic_split,
        panel.source_coverage,
        panel.land_flag_counts,
        features.static_features,
        features.commune_null_profile,
        features.knn_imputed_statics,
        features.smoothed_lag_features,
        features.smoothing_alpha_fit,
        features.feature_table,
        features.feature_refresh,
        imputation.chained_impute_panel,
        imputation.chained_impute_weather,
        imputation.imputation_validation,
        imputation.panel_imputation_validation,
        imputation.imputation_histograms,
        imputation.weather_imputation_histograms,
        imputation.zone_height_knn_approx,
        preprocessing.yeo_johnson_fit,
        preprocessing.standardize_weather,
        preprocessing.median_impute_flags,
        preprocessing.rare_value_replace,
        preprocessing.target_encoding_table,
        preprocessing.target_encode_crossfit,
        splits.commune_split,
        splits.split_apply,
        splits.split_audit,
        splits.commune_kfold,
        splits.positional_holdout,
        exploration.weather_summary,
        exploration.weather_quantiles_approx,
        exploration.fd_histogram,
        exploration.kernel_density,
        exploration.weather_correlations,
        exploration.hexbin_counts,
        exploration.outcome_summary,
        exploration.feature_profile_report,
        exploration.completed_panel_profile,
        exploration.commune_feature_histograms,
        exploration.commune_feature_densities,
        exploration.commune_feature_hexbins,
        weather_models.ols_coefficients,
        weather_models.saved_model_scoring,
        weather_models.ols_commune_cv,
        weather_models.elastic_net_coefficients,
        weather_models.elastic_net_cv_path,
        linear_forecasts.ols_forecast,
        linear_forecasts.ols_diagnostics,
        linear_forecasts.top_linear_features,
        linear_forecasts.feature_means,
        linear_forecasts.ols_feature_ablation,
        serving.new_commune_scoring,
        sparse_forecasts.elastic_net_forecast,
        sparse_forecasts.elastic_net_diagnostics,
        sparse_forecasts.elastic_net_top_features,
        boosted_forecasts.boosted_forecast,
        boosted_forecasts.boosted_forecast_no_lags,
        boosted_forecasts.boosted_tuning_trials,
        boosted_forecasts.boosted_split_importance,
        boosted_forecasts.boosted_diagnostics,
        boosted_forecasts.boosted_early_stopping,
        diagnostics.diagnostics_report,
        diagnostics.run_leaderboard,
        diagnostics.worst_communes,
        diagnostics.residual_trend,
        diagnostics.residual_histogram,
        diagnostics.residual_density,
        diagnostics.error_ecdf,
        diagnostics.error_quantiles_approx,
        diagnostics.prediction_grid,
        study.study_end_to_end,
        live_weather.stream_weather_load,
        live_weather.stream_model_scoring,
        live_readings.stream_readings_upsert,
        live_readings.stream_panel_join,
        live_forecasts.stream_smoothing_state,
        monitors.stream_error_monitor,
        monitors.stream_feed_quality,
    )
}
