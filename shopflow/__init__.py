"""shopflow: clickstream models for an online shop's web-analytics export, built on Spark.

The package turns raw, nested analytics events into tables of classified events, page
visits, sessions and users, and adds the reports, audits and incremental refresh jobs
that a data team runs on top of them. Every transformation is a DataFrame function that
Catalyst plans; nothing row-level runs in Python.
"""

from shopflow.config import ModelConfig, DEFAULT_CONFIG

__all__ = ["ModelConfig", "DEFAULT_CONFIG"]
