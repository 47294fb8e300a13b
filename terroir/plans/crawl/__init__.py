"""Crawler input and output tables: the crawl frontier and the fetched objects. Fetching itself happens elsewhere."""
