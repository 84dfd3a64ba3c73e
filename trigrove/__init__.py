"""trigrove: a word-prediction knowledge base from n-gram counts, on Spark.

The model scores each word trigram of a corpus by deleted estimation, a
two-way held-out method: the corpus is split reproducibly into two folds,
trigrams are counted in each, statistics per frequency class are derived, and
each trigram gets ``(tr01 + tr10) / (N * (nr0 + nr1))`` of its total-count
class. The result is ordered by two-word context and then by descending
probability.

Modules:

- ``functions``: column expressions (trigram test, split, number parsing).
- ``operators``: DataFrame-to-DataFrame stages of the build and its reports.
- ``sources``: corpus readers and text writers.
- ``plans``: the build composed from operators, and ready-made jobs.
- ``streaming``: incremental versions of the jobs over arriving files.
"""

from trigrove.plans.build import ModelBuild, build_from_counts, build_model, count_trigrams

__all__ = ["ModelBuild", "build_from_counts", "build_model", "count_trigrams"]
