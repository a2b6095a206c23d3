"""Readers: fixed-schema tables, JSON intake lines and the translation catalog."""
