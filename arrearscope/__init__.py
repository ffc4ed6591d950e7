"""arrearscope: a Spark-native credit-risk data mart and model-monitoring engine.

Raw monthly customer and loan sources are cleaned and audited, turned into
leakage-safe feature and label stores, used to train and govern MLlib
classifiers, scored month by month and monitored for performance and
population drift. Every step is a Spark DataFrame job.
"""

__version__ = "0.1.0"
