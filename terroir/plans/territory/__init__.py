"""Regions, départements and communes: hierarchy, map geometry, neighbours and name search."""
