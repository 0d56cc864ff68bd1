"""String expressions for identifiers, codes and contact details."""

from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnOrName, as_column, holds


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that the string is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is empty or contains only spaces and tabs."""
    return holds(as_column(text).rlike(r"^[ \t]*+\z"))


def normalize_code(code: ColumnOrName) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)


def uuid_per_key(key: ColumnOrName) -> Column:
    """Generate a random UUID shared by all rows with the same key, without a shuffle."""
    digest = F.md5(F.concat(F.lit(uuid4().hex), as_column(key).cast("string")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
