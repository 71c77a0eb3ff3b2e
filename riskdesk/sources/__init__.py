"""Typed reads of the raw tables, validation and the curated tables built from them."""
