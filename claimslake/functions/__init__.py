"""Column-level building blocks: all built-in Spark expressions, no Python UDFs."""

from claimslake.functions.columns import lowercase_columns, nullify_sentinels, underscore_columns
from claimslake.functions.money import to_money, total_money
from claimslake.functions.text import (
    INVALID_EMAIL,
    MISSING_WORDS,
    email_domain,
    is_missing_word,
    standardize_phone,
)

__all__ = [
    "INVALID_EMAIL",
    "MISSING_WORDS",
    "email_domain",
    "is_missing_word",
    "lowercase_columns",
    "nullify_sentinels",
    "standardize_phone",
    "to_money",
    "total_money",
    "underscore_columns",
]
