"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

Each module holds one operator, which takes DataFrames and returns DataFrames. ``queries`` binds
them to the tables of a warehouse folder. Nothing else in the library depends on this package.
"""
