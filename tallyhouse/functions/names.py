"""Supplier name normalization that removes common data entry variations."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, upper

# Legal suffixes that are not part of a company's trading name.
LEGAL_FORMS = (
    "CO",
    "COMPANY",
    "CORP",
    "GMBH",
    "GROUP",
    "INC",
    "LLC",
    "LLP",
    "LTD",
    "PLC",
)

_NOT_ALPHANUMERIC = r"[^\p{L}\p{Nd}]"


def normalize_name(name: Column | str) -> Column:
    """Uppercase the name and remove non-alphanumeric characters. Accents are not folded."""
    return regexp_replace(upper(name), _NOT_ALPHANUMERIC, "")


def normalize_trading_name(name: Column | str) -> Column:
    """Normalize the name like :func:`normalize_name`, also removing a trailing legal suffix."""
    suffix_pattern = (
        rf"{_NOT_ALPHANUMERIC}(?:{'|'.join(LEGAL_FORMS)}){_NOT_ALPHANUMERIC}*+\z"
    )
    return regexp_replace(upper(name), f"{suffix_pattern}|{_NOT_ALPHANUMERIC}", "")
