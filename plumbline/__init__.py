"""Rule-driven data quality checks and column profiling on Spark."""

from plumbline.config import ConfigError, Rule, RuleSet, Source

__all__ = ["ConfigError", "Rule", "RuleSet", "Source"]
