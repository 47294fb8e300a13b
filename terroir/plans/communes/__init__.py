"""Cross-domain views: commune profiles, scorecards, segments and chart facets."""
