"""lakeshape: batch and incremental lake jobs written as Spark DataFrame plans.

The library takes messy source tables through a Raw -> Trusted -> Refined
lake and answers reporting questions over them.  Every public function either
maps DataFrames to DataFrames (operators, functions) or takes a SparkSession
and a folder of input tables and returns the result of one job (plans).
"""

__all__ = ["sources", "operators", "functions", "plans", "streaming"]
