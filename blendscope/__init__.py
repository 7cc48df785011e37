"""blendscope: recipe accuracy of batch-blending plants, as Spark jobs.

A customer order (a *lot*) is blended as a sequence of batches; each batch
weighs the recipe's ingredients (*additions*) in turn. The library brings the
weighing logs of every plant into one canonical shape, sets aside lots whose
logs break a data-quality rule, measures how far each ingredient's share of
the whole lot lies from its recipe share, and builds the reports that compare
plants and follow logging errors over time.

Packages:

* ``sources``   - declared schemas and readers of the plant exports and workbooks
* ``functions`` - column expressions (times, recoding, percentages, size bands)
* ``operators`` - DataFrame -> DataFrame building blocks (dedup, lot rules, KPI, stats)
* ``plans``     - the jobs a user runs, each ``job(spark, data_dir, ...)``
* ``streaming`` - incremental and streaming maintenance of the result tables
"""

__version__ = "0.1.0"
