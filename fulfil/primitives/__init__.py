"""Relational primitives that preserve parallelism under data skew."""
