"""Text preparation for LLM training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package.
"""

from barsieve.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
