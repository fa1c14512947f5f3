"""Operators for preparing text and vector corpora for model training:
quality scoring, near-duplicate joins, removal of repeated passages, source
mixing, sequence packing, chat formatting, token counts, vector search and
web archives. Nothing else in the library depends on this package."""
