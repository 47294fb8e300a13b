"""Text preprocessing for language-model training: filtering, deduplication, decontamination, formatting and packing.

Nothing else in the library depends on this subpackage. Its operators accept DataFrames from any source; `queries`
applies each of them to the tables in a data directory.
"""
