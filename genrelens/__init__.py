"""genrelens: entity-level sentiment analytics on labelled reviews, on Spark.

Reviews become entity mentions with sentiment scores; mentions joined with
genre labels become facts; facts become per-genre profiles (TF-IDF weight,
mean, deviation and histogram of sentiment per entity). New texts are
classified with Naive Bayes or a random forest, or compared entity by entity
with the profiles by Gaussian overlap or weighted Jaccard similarity.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
