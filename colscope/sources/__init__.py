"""Readers that turn raw inputs into DataFrames, and document writers."""
