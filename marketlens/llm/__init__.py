"""Operators for preparing language-model training text: deduplication, language and quality
scoring, licence detection, token counting, benchmark decontamination and source mixing."""

import sys

from pyspark import cloudpickle

# Functions go to the executors with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
