"""Text preprocessing for language-model training: cleaning, deduplication, scanning, mixing, sharding and packing.

The operators take DataFrames; ``queries`` applies each of them to a directory of tables.
"""
