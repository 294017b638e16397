"""Text corpus preparation for language model training: deduplicate, filter, count and mix.

Every operator takes a DataFrame and returns the same rows with its results as additional columns.
All operators handle edge cases the same way:

- Each row is one document, even if its id is null or duplicated. Identical rows are duplicates.
- Null text is treated as an empty string. Texts are always processed in full.
- An input column with the same name as an output column is replaced. Other columns pass through.
- An empty input produces an empty result with the usual output columns.

Unless an operator documents otherwise, words are delimited by ASCII whitespace.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
