"""Detect rare fraudulent payments in large, heavily imbalanced datasets with Spark.

``plans`` and ``streaming`` contain the runnable jobs. Jobs are composed of the DataFrame
transformations in ``operators``, read their input through ``sources`` and write through ``storage``.
"""

__version__ = "0.3.0"
