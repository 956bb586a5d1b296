"""Shared column expressions that define all per-order metrics and rounding rules."""
