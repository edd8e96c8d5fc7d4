"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame with ``doc_id`` and ``text`` columns. Unless its docstring says
otherwise:

- Null text is treated as empty, and text is never truncated.
- Reports have one row per input row, including rows with null ids and duplicate rows.
- Other columns are ignored regardless of name; ``drop_*`` functions pass them through unchanged.
- An empty DataFrame produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
