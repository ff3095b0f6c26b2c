"""Text preparation for language-model training: extraction, filtering, deduplication, mixing and sharding.

The operators take DataFrames. A documents table must have ``doc_id`` (bigint) and ``text`` columns and may have
others. Nothing else in the library depends on this package.
"""

from homeworth.runtime.tasks import register_module_by_value

register_module_by_value(__name__)
