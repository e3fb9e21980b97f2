"""Turn scraped journal PDFs into clean, single-language training text with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few Python helpers that run on executors are serialized with each task.
# Executors then do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
