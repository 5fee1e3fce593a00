FROM tracked_correlations
