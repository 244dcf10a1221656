"""Structured Streaming jobs that keep the modelling table and its reports current."""
