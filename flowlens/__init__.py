"""flowlens: Spark-native analysis of product events and customer text.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``; column helpers return ``Column`` expressions. The
``plans`` package holds ready-made jobs over the product tables, and
``streaming`` keeps some of them current from a growing feed.
"""

__version__ = "0.1.0"
