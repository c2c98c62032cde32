"""kestrel: product-analytics operators on Spark DataFrames.

Profiling and cleaning tables, trimming outliers, segment, cohort and
revenue metrics, distribution summaries, hypothesis tests, and the design,
validation and readout of A/B experiments.  Every operator is a
``DataFrame -> DataFrame`` function or a ``Column`` builder; the heavy work
stays in Spark's JVM (built-in functions, whole-stage codegen), and each
result is a small DataFrame rather than a collected Python object.
"""

__version__ = "0.1.0"
