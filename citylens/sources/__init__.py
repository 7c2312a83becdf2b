"""Readers that turn raw line tables and text files into typed DataFrames."""
