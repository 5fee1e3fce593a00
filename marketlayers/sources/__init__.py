"""Readers for the input tables, and readers and writers for the stored layers."""
