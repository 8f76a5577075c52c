"""Preparing text for language-model training: extraction, filtering, mixing and packing."""
