"""DataFrame operators: flattening, features, scoring, reports, cohorts, profiles, feed."""
