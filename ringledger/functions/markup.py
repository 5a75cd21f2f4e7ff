"""Minimal HTML parsing for extracting drop-down options from saved pages."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, lit, regexp_extract_all, replace

# Entities found in attribute values. The ampersand comes last to avoid double decoding.
_ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def option_values(html: Column) -> Column:
    """Extract non-empty ``<option>`` values in document order, without decoding entities."""
    values = regexp_extract_all(html, lit('<option value="([^"]*)"'), 1)
    return array_remove(values, "")


def decode_entities(text: Column) -> Column:
    """Decode HTML entities in an attribute value to match what a browser would submit."""
    for entity, character in _ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text
