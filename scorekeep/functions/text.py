"""String normalization for names and codes."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters regardless of locale, leaving other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_model_name(name: Column) -> Column:
    """Normalize `name` to match candidate names: trimmed, lowercase and hyphen-separated."""
    return translate(lower_ascii(trim(name)), "._", "--")
