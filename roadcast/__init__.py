"""Route, weather and traffic analytics on Spark.

The library turns stored road networks, route plans, weather and traffic
responses, collected observations and labelled trips into clean feature
tables, route alternatives, trained route classifiers and scored requests.
Every operator is a plain ``DataFrame -> DataFrame`` function (or returns a
``Column``), so jobs compose with ``df.transform`` and Catalyst plans the
whole chain.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "models"]
