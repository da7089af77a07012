"""finguard: transaction monitoring and financial-crime case analytics on Apache Spark.

The library turns a bank's posting feed into rule-based alerts, scores customer risk,
carries alerts through investigations, cases and suspicious activity reports, keeps an
audit trail, and measures how well rules and investigators perform.

Layout:
    finguard.sources     typed table reads and the table sinks (append, replace, merge)
    finguard.functions   exact-arithmetic column helpers, keyed hashes, dense numbering
    finguard.operators   DataFrame -> DataFrame business operators
    finguard.plans       jobs that read a folder of tables and run one report or step
    finguard.streaming   Structured Streaming versions of the detection rules
"""

__version__ = "0.1.0"
