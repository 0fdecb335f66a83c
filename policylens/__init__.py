"""policylens: Spark jobs over government policy-response exports.

Reads the daily CSV exports of a policy-response tracker (one row per
jurisdiction and day, seven containment measures), extracts the lockdown and
control cohorts of a country, counts and ranks states, and audits, profiles
and streams the exports. Every job is a Spark DataFrame plan.
"""

__version__ = "0.1.0"
