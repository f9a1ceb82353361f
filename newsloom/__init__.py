"""newsloom: news-feed text analytics and post recommendation on Spark.

The library ingests landed feed listings and a labelled news corpus, cleans
text with native Spark expressions, trains a TF-IDF category classifier, fits
one topic model per category and recommends posts to every user at once.
Every public function takes and returns DataFrames; the named jobs in
``newsloom.plans`` take ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
