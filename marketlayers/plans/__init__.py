"""Idempotent batch jobs that move data between the stored layers."""
