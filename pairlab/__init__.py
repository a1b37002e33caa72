"""pairlab: text-pair feature engineering, classification and evaluation on Spark.

Layers:

* :mod:`pairlab.functions` - native column expressions (cleaning, tokens,
  pair features, labels, keyed hashing).
* :mod:`pairlab.operators` - DataFrame operators (latest-row merges, keyed
  sampling, vocabularies, distributed running totals, evaluation metrics and
  curves, profiling).
* :mod:`pairlab.sources` - table loading, landed TSV parsing with
  quarantine, CSV exports.
* :mod:`pairlab.plans` - Spark ML pipelines, model training and tuning, and
  the named jobs that read pair tables and return DataFrames.
* :mod:`pairlab.streaming` - Structured Streaming jobs over landed files.
"""

__version__ = "0.1.0"
