"""Ready-made jobs over the product tables, each a function of ``(spark, base_dir)``."""
