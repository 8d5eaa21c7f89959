"""Forecourt: validate, clean, load and analyse messy used-car listings on Apache Spark."""

from forecourt.rules import Rules

__all__ = ["Rules"]
