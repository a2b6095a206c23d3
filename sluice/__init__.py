"""Record intake and data quality for web-form submissions on Spark.

Raw form submissions are cleaned the way browser controls clean them, checked
against declarative rule sets, split into accepted rows and a quarantine with
reasons, exported and delivered as JSON, and followed through their delivery
outcomes; per-visitor state such as the saved language, first-seen page elements
and open field errors is derived from event logs, in batch and as streams.
"""

__version__ = "0.1.0"
