"""Registry of the library's jobs and queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from gableflow.plans.engagement import (
    activity,
    first_hour,
    hourly,
    ingest,
    late_rows,
    profiles,
    reports,
)
from gableflow.plans.engagement import queries as engagement_queries
from gableflow.plans.housing import (
    evaluation,
    experiments,
    preparation,
    profiling,
    recipes,
    scoring,
    selection,
)
from gableflow.plans.housing import queries as housing_queries
from gableflow.plans.housing.named_columns import train_on_columns
from gableflow.plans.people import ages
from gableflow.plans.people import queries as people_queries
from gableflow.plans.telemetry import messages, monitor, samples
from gableflow.plans.telemetry import queries as telemetry_queries
from gableflow.plans.text import queries as text_queries
from gableflow.plans.text import words

JOBS: dict[str, Callable] = {
    "profile-numbers": profiling.profile_numbers,
    "number-quantiles": profiling.number_quantiles,
    "correlations": profiling.correlations,
    "category-tests": profiling.category_tests,
    "validate-sales": preparation.validate_sales,
    "split-at-random": preparation.split_at_random,
    "scale-sales": preparation.scale_sales,
    "scale-houses": preparation.scale_houses,
    "fill-sales": preparation.fill_sales,
    "fill-houses": preparation.fill_houses,
    "index-levels": preparation.index_levels,
    "unseen-levels": preparation.find_unseen_levels,
    "feature-table": preparation.write_feature_table,
    "best-features": selection.project_best_features,
    "select-forward": selection.select_forward,
    "lasso": selection.lasso_terms,
    "train": recipes.train_price_model,
    "train-columns": train_on_columns,
    "train-iteratively": experiments.trace_training,
    "cross-validate": experiments.cross_validate_ridge,
    "compare-features": experiments.compare_feature_sets,
    "sweep-selection": experiments.sweep_selection_size,
    "evaluate-without-leakage": experiments.evaluate_without_leakage,
    "neighborhood-models": evaluation.fit_neighborhoods,
    "backtest": evaluation.backtest_by_year,
    "price-houses": scoring.price_houses,
    "stream-prices": scoring.start_pricing,
    "stream-refit": scoring.start_refitting,
    "ingest-interactions": ingest.start_interaction_ingest,
    "ingest-posts": ingest.start_post_ingest,
    "enrich": profiles.start_enrichment,
    "profile-changes": profiles.export_changes,
    "hourly-counts": hourly.start_hourly_updates,
    "closed-hours": hourly.start_closed_hours,
    "counts-by-profile": hourly.start_counts_by_profile,
    "counts-by-latest-profile": hourly.start_counts_by_latest_profile,
    "counts-by-demographic": hourly.start_counts_by_demographic,
    "active-users": hourly.start_active_users,
    "lateness-losses": late_rows.lateness_losses,
    "separate-late-rows": late_rows.separate_late_rows,
    "merge-late-rows": late_rows.merge_late_rows,
    "first-hour-pairs": first_hour.start_first_hour_pairs,
    "first-hour-totals": first_hour.start_first_hour_totals,
    "reaction-timeline": first_hour.start_reaction_timeline,
    "quiet-posts": first_hour.start_quiet_posts,
    "deduplicate": activity.start_deduplication,
    "video-totals": activity.start_video_totals,
    "trending": activity.start_trending,
    "sessions": activity.start_sessions,
    "heavy-videos": reports.find_heavy_videos,
    "reaction-delays": reports.reaction_delays,
    "early-audience": reports.early_audience,
    "join-losses": reports.join_losses,
    "reaction-dependence": reports.reaction_dependence,
    "predict-reach": reports.predict_reach,
    "usage-percentages": samples.percentages,
    "publish-usage": samples.start_publishing,
    "monitor-fleet": monitor.start_monitoring,
    "silences": samples.find_silences,
    "overloads": samples.find_overloads,
    "usage-by-minute": messages.start_minute_stats,
    "fleet-status": messages.start_fleet_status,
    "pair-readings": messages.start_pairing,
    "usage-quantiles": messages.host_quantiles,
    "word-count": words.count_tokens,
    "top-words": words.commonest_tokens,
    "top-words-by": words.commonest_words_by,
    "vocabulary-sizes": words.vocabulary_sizes,
    "stream-word-counts": words.start_word_counts,
    "people-by-age": ages.count_people_by_age,
}

QUERIES: dict[str, Callable] = {
    name: function
    for module in (
        housing_queries,
        engagement_queries,
        telemetry_queries,
        text_queries,
        people_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
