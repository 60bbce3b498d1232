"""Prepare LLM training data from a document corpus: filtering, deduplication, decontamination and token files."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
