"""tidewater: batch analytics jobs for text, accounts, employees and flights on Spark.

The package is organised by layer:

* ``tidewater.sources``   readers and writers for Parquet, CSV and text files, literal tables
* ``tidewater.functions`` column expressions (tokenizers, trimming, lengths, number and date parsing)
* ``tidewater.operators`` DataFrame-to-DataFrame building blocks (joins, aggregates, splits,
  user-defined aggregates and group functions, graph search)
* ``tidewater.plans``     end-to-end jobs and the named queries built from them
* ``tidewater.streaming`` Structured Streaming versions of the word count and flights jobs

Every operator is a plain function over DataFrames or Columns, so jobs compose with
``DataFrame.transform`` and Spark's optimizer sees one declarative plan.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

# User functions defined here (aggregates, group functions, tokenizers, batch processors)
# run in Spark's Python workers. Pickling this package by value ships their code with
# each task, so executors need no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
