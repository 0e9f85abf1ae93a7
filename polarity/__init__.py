"""polarity: a PySpark text-classification engine for short messages.

It loads labeled corpora, tokenizes and hashes them into features, trains
Naive Bayes models that are stored as tables, evaluates them by hold-out and
cross-validation, and scores live message streams with saved models.

Subpackages:

* ``functions``  - Column expressions: hashing, tokenizers, CSV field splitting.
* ``sources``    - readers for the tables and folders the jobs consume, and the model store.
* ``operators``  - DataFrame -> DataFrame building blocks (parsing, splits, features,
  Naive Bayes fitting and scoring, evaluation, normalization, sketches).
* ``plans``      - end-to-end batch jobs over a folder of tables.
* ``streaming``  - Structured Streaming jobs over the message feed.
"""

__version__ = "0.1.0"
