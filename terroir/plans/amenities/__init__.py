"""Jobs for public amenities, health facilities and festivals."""
