"""Shared corpus utilities: checkpointing, word splitting, tokenization and connected components."""
