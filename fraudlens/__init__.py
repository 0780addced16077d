"""fraudlens: Spark-native feature screening and imbalanced binary classification.

Composable DataFrame operators for wide numeric tables with a rare binary
outcome, such as card payments labelled as fraud: class profiles, Pearson
screens and matrices, repeatable sampling and splitting, class weighting,
logistic regression with MLlib, and evaluation tables (ROC curves, exact AUC,
per-class and weighted metrics). ``fraudlens.plans`` chains them into the
jobs of a study; ``fraudlens.streaming`` runs the ingest side incrementally.
"""

__version__ = "0.1.0"
