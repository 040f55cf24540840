"""pagelake: captured web pages, API responses and images as clean Spark tables.

Jobs read tables of already captured pages (``captures``), photos
(``images``) and crawl constants, extract records from the pages inside
Spark tasks, clean them with native column expressions, deduplicate, join
listings to detail pages and photos, and load the results into stored
Parquet tables, in batch or with Structured Streaming.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
