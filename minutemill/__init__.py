"""Aggregate JSON logs into per-minute metrics and run the related jobs and reports."""

from minutemill.spec import Lookup, Metric, Spec, SpecError
from minutemill.spec_file import load_spec

__all__ = ["Lookup", "Metric", "Spec", "SpecError", "load_spec"]
