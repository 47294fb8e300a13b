"""Resident reviews: extraction, the document store, sentiment, terms, themes and ratings.

Documents are keyed by index (`idx`) and `comment_id`. The same id can appear in multiple indices.
"""
