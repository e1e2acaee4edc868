"""mercato: retail demand forecasting and financial-news sentiment as Spark jobs.

The package is a set of DataFrame-to-DataFrame operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), whole jobs over a
folder of tables (``plans``) and streaming variants of the stateless jobs
(``streaming``).
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
