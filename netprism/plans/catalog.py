"""Index of the named queries: name -> (function of (spark, base_dir), reference SQL or None).

A query's reference SQL, where it has one, is the module constant ``<NAME>_SQL`` beside the
query's function. It states the same result independently, for DuckDB over the same tables
(registered as views under their names); the test suite compares the two.
"""

from __future__ import annotations

from netprism.plans import (alerts, clickstream, deciles, embeddings, entropy, forecasts, graph, ingest, models,
                            profiles, reports, series, text)

_MODULES = {
    entropy: [
        "in_degree_entropy", "out_degree_entropy", "in_degree_port_entropy", "out_degree_port_entropy",
        "source_ratio_entropy", "byte_share_entropy", "egress_entropy_5min", "entropy_feature_table",
        "segment_in_degree_entropy",
    ],
    profiles: [
        "relationship_rollup", "watchlist_hits", "port_averages", "hour_of_day_profile",
        "connection_counts", "describe_flows", "byte_quantiles_per_port", "byte_histogram",
        "byte_density", "hourly_port_profile", "reconcile_counts", "relationship_count_of_counts",
        "count_band_crosstab", "port_class_crosstab", "hour_by_port_class_pivot",
        "firewall_port_group_report", "flows_outside_segments", "subnet_traffic", "sample_per_bucket",
        "bytes_outlier_rescale", "flow_key_range_scan", "flow_term_search", "audit_sample",
        "expand_host_ranges", "flows_by_port_export", "feed_gaps", "port_bursts", "relationship_rank_slice",
    ],
    deciles: [
        "destination_deciles", "destination_decile_profile", "top_destinations_per_bin",
        "proxy_bin_hourly_series", "bin_activity_series",
    ],
    alerts: [
        "relationship_baseline", "novelty_alerts", "alert_summary", "band_alerts", "alert_job",
    ],
    series: [
        "hourly_port_series", "calendar_features", "seasonal_difference", "chronological_split",
        "seasonal_decompose", "acf_pacf", "ar_fit", "ar_forecast", "walk_forward_forecast",
        "forecast_errors", "residual_diagnostics", "normality_test", "proxy_hourly_series",
        "entropy_components_correlation",
    ],
    clickstream: [
        "visitor_features", "single_hit_visitors", "visit_first_last_flags", "visitor_last_hit",
    ],
    text: [
        "notes_ingest", "message_ingest", "notes_corpus", "notes_token_ratio", "notes_cancel_classifier", "notes_cancel_report",
        "message_class_counts", "message_vocabulary", "message_term_counts", "spam_naive_bayes",
    ],
    models: [
        "visitor_order_forest", "visitor_tree_cv", "visitor_feature_importances", "spam_classifier_eval",
    ],
    graph: [
        "host_adjacency", "graph_summary", "host_components", "kcore_groups", "large_clique",
    ],
    ingest: ["flow_ingest", "proxy_ingest", "wire_event_ingest"],
    forecasts: ["arima_ma_forecast", "sarimax_entropy_forecast", "structural_forecast", "additive_forecast", "port_model_selection",
                "walk_forward_ma_forecast"],
    reports: ["source_week_report", "rolling_byte_quantiles"],
    embeddings: ["embedding_knn"],
}

QUERIES = {
    name: (getattr(module, name), getattr(module, f"{name.upper()}_SQL", None))
    for module, names in _MODULES.items()
    for name in names
}
