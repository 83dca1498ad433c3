"""Column expressions that reproduce the reading model's text rules."""

from keyflow.functions.formatting import csv_field, java_double_string, reading_text
from keyflow.functions.text import space_tokens, utf16_length

__all__ = ["csv_field", "java_double_string", "reading_text", "space_tokens",
           "utf16_length"]
