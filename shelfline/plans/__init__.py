"""The catalogue jobs. Every query is a function of (spark, folder) returning a DataFrame, where
``folder`` holds the Parquet tables by name; writers of outputs live in ``shelfline.plans.jobs``."""
