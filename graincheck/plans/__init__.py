"""The support desk's models and jobs, each a function of ``(spark, data_dir)``."""
