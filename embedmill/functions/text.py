"""Expressions that build the model input text for a corpus row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces a null title or text in the model input. Existing embeddings were built with this value.
MISSING_FIELD_PLACEHOLDER = "nan"


def clean_text(column: str, placeholder: str = MISSING_FIELD_PLACEHOLDER) -> Column:
    """Fill nulls and replace each line feed with a space; never trim, truncate or normalise."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(placeholder))
    return F.replace(text, F.lit("\n"), F.lit(" "))


def build_model_input(title: str = "title", text: str = "text") -> Column:
    """Concatenate the cleaned title and text, separated by a single space."""
    return F.concat_ws(" ", clean_text(title), clean_text(text))


def fingerprint(inputs: str) -> Column:
    """Hash an array of inputs to detect any change in their text, boundaries or order."""
    return F.sha2(F.to_json(inputs), 256)
