"""Statistics for exploratory charts: profiles, quantiles, histograms, correlation and mutual information."""
