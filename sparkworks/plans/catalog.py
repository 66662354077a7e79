"""Every batch query of ``sparkworks.plans`` by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkworks.plans import (
    biopsies,
    connections,
    crabs,
    documents,
    exoplanets,
    feed,
    flight_lines,
    flights,
    flowers,
    followers,
    late_flights,
    people,
    routes,
    sparse,
)


def queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Query name to function ``(spark, data_dir) -> DataFrame``."""
    return {
        "airport_delay_report": flights.airport_delay_report,
        "airports_distinct": flights.airports_distinct,
        "biopsy_label_index": biopsies.biopsy_label_index,
        "biopsy_logistic": biopsies.biopsy_logistic,
        "biopsy_model_choice": biopsies.biopsy_model_choice,
        "biopsy_prepare": biopsies.biopsy_prepare,
        "biopsy_rule_confusion": biopsies.biopsy_rule_confusion,
        "busiest_airports": routes.busiest_airports,
        "carrier_delay_totals": flights.carrier_delay_totals,
        "flight_late_forecast": late_flights.flight_late_forecast,
        "cheapest_fares": routes.cheapest_fares,
        "crab_elastic_net": crabs.crab_elastic_net,
        "crab_elastic_net_history": crabs.crab_elastic_net_history,
        "crab_feature_vectors": crabs.crab_feature_vectors,
        "crab_keyed_split": crabs.crab_keyed_split,
        "crab_least_squares": crabs.crab_least_squares,
        "crab_residuals": crabs.crab_residuals,
        "document_keywords": documents.document_keywords,
        "document_text_classifier": documents.document_text_classifier,
        "exoplanet_candidates": exoplanets.exoplanet_candidates,
        "exoplanet_features_prepare": exoplanets.exoplanet_features_prepare,
        "exoplanet_random_forest": exoplanets.exoplanet_random_forest,
        "exoplanet_snr_pr_auc": exoplanets.exoplanet_snr_pr_auc,
        "exoplanet_snr_roc_auc": exoplanets.exoplanet_snr_roc_auc,
        "feed_line_preview": feed.feed_line_preview,
        "feed_lines_with_token": feed.feed_lines_with_token,
        "feed_term_hashing": feed.feed_term_hashing,
        "feed_token_lengths": feed.feed_token_lengths,
        "feed_tokenize": feed.feed_tokenize,
        "feed_tokens_containing": feed.feed_tokens_containing,
        "feed_word_count": feed.feed_word_count,
        "flight_count": flights.flight_count,
        "flight_delay_describe": flights.flight_delay_describe,
        "flight_feed_ingest": flight_lines.flight_feed_ingest,
        "flight_feed_quarantine": flight_lines.flight_feed_quarantine,
        "flight_lines_default_parse": flight_lines.flight_lines_default_parse,
        "flight_lines_to_maps": flight_lines.flight_lines_to_maps,
        "flights_csv_roundtrip": flights.flights_csv_roundtrip,
        "flights_distinct_rows": flights.flights_distinct_rows,
        "flights_total_distance": flights.flights_total_distance,
        "flower_centre_cost": flowers.flower_centre_cost,
        "flower_kmeans": flowers.flower_kmeans,
        "flower_pca": flowers.flower_pca,
        "flower_random_forest": flowers.flower_random_forest,
        "flower_rule_accuracy": flowers.flower_rule_accuracy,
        "flower_rule_weighted_f1": flowers.flower_rule_weighted_f1,
        "follow_sentences": followers.follow_sentences,
        "follow_suggestions": followers.follow_suggestions,
        "follower_components": followers.follower_components,
        "follower_degrees": followers.follower_degrees,
        "follower_graph_size": followers.follower_graph_size,
        "follower_pagerank": followers.follower_pagerank,
        "follower_pagerank_top": followers.follower_pagerank_top,
        "route_components": routes.route_components,
        "follower_triangles": followers.follower_triangles,
        "follower_tuple_roundtrip": followers.follower_tuple_roundtrip,
        "follower_vertices": followers.follower_vertices,
        "long_routes": routes.long_routes,
        "masked_components": followers.masked_components,
        "missed_connections": connections.missed_connections,
        "most_followed_users": followers.most_followed_users,
        "people_count_by_age": people.people_count_by_age,
        "people_json_ingest": people.people_json_ingest,
        "people_over_21": people.people_over_21,
        "people_quarantine": people.people_quarantine,
        "people_view_query": people.people_view_query,
        "profile_subgraph_edges": followers.profile_subgraph_edges,
        "route_degrees": routes.route_degrees,
        "route_fares": routes.route_fares,
        "route_graph_edges": routes.route_graph_edges,
        "route_graph_size": routes.route_graph_size,
        "route_graph_vertices": routes.route_graph_vertices,
        "route_triplets": routes.route_triplets,
        "sparse_categorical_slots": sparse.sparse_categorical_slots,
        "sparse_decision_tree": sparse.sparse_decision_tree,
        "sparse_knn_approx": sparse.sparse_knn_approx,
        "sparse_libsvm_parse": sparse.sparse_libsvm_parse,
        "sparse_linear_svm": sparse.sparse_linear_svm,
        "sparse_pca_knn": sparse.sparse_pca_knn,
        "sparse_tree_rules": sparse.sparse_tree_rules,
        "top_hubs": routes.top_hubs,
        "top_ranked_profiles": followers.top_ranked_profiles,
    }
